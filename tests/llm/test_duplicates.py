"""Near duplicates, recurring lines and embeddings against brute force on small rows with odd ones."""

import random

import numpy as np

from cohortcast.llm import embeddings, line_dedup, simhash
from cohortcast.llm.components import connected_components

WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


def components(ids, linked):
    """Smallest id reachable from each row, by spreading labels until nothing changes."""
    label, before = np.array(ids), None
    while before is None or (label != before).any():
        before = label
        label = np.where(linked, label[:, None], np.iinfo(np.int64).max).min(0)
    return label.tolist()


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)}


def test_fingerprints_link_as_all_pairs_do(spark):
    long = prose(1, 300)
    texts = [long, long, long.replace(" ", "  ").upper(), long + " end", long + " other end", None, "", "one two", "ONE two", "x" * 5000]
    texts += [prose(1, 300 - i) for i in range(1, 8)] + [prose(s, 40) for s in range(2, 40)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(0, long, "clash"), (None, long, "clash")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, component_id string"), 4, 4).collect()
    assert len(found) == len(rows)
    prints = np.array([simhash.fingerprint(t, 4) for t in texts])
    near = np.bitwise_count((prints[:, None] ^ prints[None]).view(np.uint64)) <= 4
    want = components(range(len(texts)), near)
    assert want[1] == want[2] == 0 and want[6] == 5
    for r in found:
        if r.doc_id is not None:
            assert (r.component_id, r.fingerprint) == (want[r.doc_id], f"{int(prints[r.doc_id]) % (1 << 64):016x}")
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"), 4, 4)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want)) and kept.columns == ["doc_id", "text", "fingerprint"]


def test_no_documents_no_duplicates(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(none).count() == simhash.drop_near_duplicates(none).count() == line_dedup.drop_recurring_lines(none).count() == 0


def test_lines_stay_in_their_first_document(spark):
    shared, longer = "released under the open licence", prose(3, 60)
    changed = longer.rsplit(" ", 1)[0] + " elsewhere"
    rows = [
        (3, f"{shared}\n{prose(4, 20)}\nthe end", 1), (1, f"{prose(5, 20)}\n{shared}\nthe end", 1), (2, longer, 1), (5, changed, 1),
        (6, f"page 7 of the long report\n{prose(6, 9)}", 1), (7, f"page 12 of the long report\n{prose(7, 9)}", 1), (8, f"{prose(8, 9)}\n{prose(8, 9)}", 1), (9, None, 1), (10, "", 1), (8, f"{prose(8, 9)}\n{prose(8, 9)}", 1),
    ]
    got = line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string, line int"))
    texts = {r.doc_id: r.text for r in got.collect()}
    assert got.columns == ["doc_id", "text", "line"] and got.count() == len(rows)
    assert texts[3] == f"{prose(4, 20)}\nthe end" and texts[1] == rows[1][1] and texts[2] == longer
    assert texts[5] == "" and texts[6] == rows[4][1] and texts[7] == rows[5][1]
    assert texts[8] == rows[6][1] and texts[9] is None and texts[10] == ""


def test_lines_with_scattered_fields_are_copies(spark):
    long, short = prose(20, 40).split(), prose(21, 12).split()
    change = lambda words, *places: " ".join(f"other{'abcdefgh'[p % 8]}" if p in places else w for p, w in enumerate(words))
    lines = [[change(long), change(short)], [change(long, 5, 22, 37), change(short, 6)], [change(long, 8, 17, 26, 34), change(short, 11)], [change(long, 4, 8, 17, 26, 34), change(short, 6, 11)]]
    got = line_dedup.drop_recurring_lines(spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(lines)], "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {0: "\n".join(lines[0]), 1: "", 2: "", 3: ""}


def test_numbers_are_fields_where_many_documents_have_the_line(spark):
    words = prose(22, 20).split()
    notice = lambda i: " ".join([*words[:4], f"{i}", f"May{i * 7}", *words[6:17], f"{i * i}", f"x{i}", words[19]])
    row = "sales by month and region " + " ".join(["{}"] * 15)
    lines = lambda i: [notice(i), f"page {i} of the long report", row.format(*range(i, i + 15)), " ".join(map(str, range(i, i + 20)))]
    for documents in (line_dedup.MANY - 1, line_dedup.MANY):
        texts = {i: "\n".join(lines(i)) for i in range(documents)}
        got = line_dedup.drop_recurring_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
        want = {i: lines(i)[3] for i in texts} | {0: texts[0]} if documents == line_dedup.MANY else texts
        assert {r.doc_id: r.text for r in got.collect()} == want


def test_facts_that_differ_in_numbers_stay(spark):
    long = "In {} the town by the river had {} people, two schools and a market that opened on every day of the week"
    texts = ["In 2019 the town had 3400 people.\n" + long.format(2019, 3400), "In 1950 the town had 120 people.\n" + long.format(1950, 120)]
    alone = [(i, t) for i, t in enumerate(texts)]
    for rows in (alone, alone + [(i, "") for i in range(2, 3000)]):  # documents without such lines change nothing
        got = line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
        assert {r.doc_id: r.text for r in got.collect()} == dict(rows)


def test_recurring_lines_equal_a_plain_count(spark):
    r = random.Random(9)
    line = lambda: " ".join(r.choice(["the", "cat", "sat", str(r.randrange(3))]) for _ in range(r.choice((2, 5, 6))))
    texts = {i: [line() for _ in range(12)] for i in range(60)}
    masked = lambda x: tuple("" if w.isdigit() else w for w in x.split())
    written, fields = {}, {}
    for i, lines in texts.items():
        for x in lines:
            written.setdefault(x, set()).add(i)
            fields.setdefault(masked(x), set()).add(i)

    def goes(i, x):
        constant = sum(map(bool, masked(x)))
        if constant < line_dedup.LEAST_WORDS:
            return constant > 0 and len(written[x]) >= line_dedup.MANY and i > min(written[x])
        varied = constant < len(x.split()) and len(fields[masked(x)]) >= line_dedup.MANY and i > min(fields[masked(x)])
        return i > min(written[x]) or varied

    want = {i: "\n".join(x for x in lines if not goes(i, x)) for i, lines in texts.items()}
    rows = [(i, "\n".join(lines)) for i, lines in texts.items()]
    got = line_dedup.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == want != dict(rows)


def test_lines_of_few_words_are_compared_as_written(spark):
    passage, tabbed = "春眠不覚暁処処聞啼鳥夜来風雨声花落知多少", "\t".join(prose(23, 9).split())
    texts = [f"{passage}\n{tabbed}\nAll rights reserved.\n\n}}\nonly here {'abcdefghijkl'[i // 2]}" for i in range(12)]
    got = line_dedup.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == {i: t if i == 0 else t.split("reserved.\n")[1] for i, t in enumerate(texts)}


def test_embeddings_link_as_all_pairs_do(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))
    vectors = [c + rng.normal(scale=s, size=16) for c in centres for s in (0.0, 0.0, 0.05, 0.12, 0.2, 0.25, 0.3)]
    rows = [(i, v.tolist(), i % 2 if i % 3 else 0) for i, v in enumerate(vectors)]
    rows += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, vectors[0].tolist(), None), (904, (vectors[0] * 7).tolist(), 0), (905, [], 0)]
    got = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    sound = [r for r in rows if r[0] < 900 or r[0] == 904]
    x = np.array([r[1] for r in sound])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in sound])
    linked = (x @ x.T >= 0.98) & (labels[:, None] == labels)
    assert linked.sum() > len(sound) + 10
    for row, n, component in zip(sound, linked.sum(1) - 1, components([r[0] for r in sound], linked), strict=True):
        assert (got[row[0]].n_links, got[row[0]].component_id) == (n, component)
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, 903, 905)) and len(got) == len(rows)
