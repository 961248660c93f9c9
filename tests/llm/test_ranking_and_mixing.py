"""Lexical search, source mixing and conversation repair against brute force on small rows with odd ones."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

from cohortcast.llm import conversations, lexical_search, mixing

WORDS = [a + b for a in "bdfgkmp" for b in "aeiou"]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS[:5] if r.random() < 0.4 else WORDS) for _ in range(n))


def ranked(docs, items, k):
    """Scores of every document for every item, straight from the formula."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own = [(i, Counter(split(t))) for i, t in docs]
    documents, words = sum(bool(c) for _, c in own), sum(sum(c.values()) for _, c in own)
    frequency = Counter(t for _, c in own for t in c)
    out = set()
    for item, text in items:
        found = []
        for i, c in own:
            m = 75 + 25 * sum(c.values()) * documents // max(words, 1)
            score = sum(int(1000 * math.log((2 * documents + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in split(text))
            found += [(-score, i is None, i or 0, i)] if score else []
        out |= {(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(found)[:k], 1)}
    return out


def test_search_ranks_as_the_formula_does(spark, monkeypatch):
    docs = [(i, prose(i % 90, 5 + i % 40)) for i in range(180)] + [(500, None), (501, ""), (502, "?! "), (None, prose(3, 9)), (503, "Ünï-BA ba_ba" + " long" * 9000), (7, prose(7, 12))]
    items = [(i, prose(1000 + i, 12)) for i in range(9)] + [(20, None), (21, "none of these"), (22, "BA ünï long Ba"), (22, "da"), (22, "da")]
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 150)
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, score string, search int").repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        found = lexical_search.search(frame, spark.createDataFrame(items, "item_id int, text string"), 5).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {tuple(r) for r in found} == ranked(docs, items[:-1], 5) and len(found) > 45


def test_search_of_nothing(spark):
    none, some = (spark.createDataFrame(x, "doc_id long, text string") for x in ([], [(1, "ba")]))
    assert lexical_search.search(none, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert lexical_search.search(some, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def shares(sizes, weights, budget, most):
    """Targets by handing out the excess again and again."""
    targets, full = {s: 0.0 for s in sizes}, set()
    while True:
        rest = budget - sum(targets[s] for s in full)
        free = {s: w for s, w in weights.items() if s not in full}
        targets |= {s: rest * w / sum(free.values()) for s, w in free.items()}
        over = {s for s in free if targets[s] > most * sizes[s]}
        if not over:
            return targets
        targets |= {s: most * sizes[s] for s in over}
        full |= over


def test_mix_meets_each_target_to_the_word(spark):
    r = random.Random(5)
    names = ["a", "B", "", "é", None, "big", "tiny", "blank"]
    rows = [(i, r.choice(names[:5]), prose(i, r.randrange(60))) for i in range(300)]
    rows += [(1000 + i, "big", prose(i, 40)) for i in range(200)] + [(2000, "tiny", "one  two\tthree "), (2001, "blank", None), (2002, "blank", " \n"), (2000, "tiny", "one  two\tthree "), (None, "tiny", "x")]
    docs = spark.createDataFrame([(*x, 1, 2.0) for x in rows], "doc_id long, source string, text string, taken int, _key double")
    mix = mixing.mix_documents(docs, (3.0, 1.0, 2.0), 1.5, 2.0)
    found = mix.collect()
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_documents(docs.repartition(7), (3.0, 1.0, 2.0), 1.5, 2.0).collect()))
    assert len(found) == len(rows)
    sizes, taken, epochs = defaultdict(int), defaultdict(int), defaultdict(set)
    for _, source, text in rows:
        sizes[source] += len((text or "").split())
    order = sorted(names, key=lambda s: (s is None, (s or "").encode()))
    want = shares(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2.0)
    for x in found:
        taken[x.source] += x.taken
        assert 0 <= x.taken <= 2 * x.size and x.source_size == sizes[x.source] and math.isclose(x.target, want[x.source], abs_tol=1e-6)
        if x.size and x.taken % x.size:
            epochs[x.source].add(x.doc_id)
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes) and all(len(cut) <= 1 for cut in epochs.values())
    unique = docs.where("doc_id <> 2000")
    texts = mixing.mixed_texts(unique, mix).groupBy("doc_id").agg({"text": "collect_list"}).collect()
    words = {t[0]: sum(len(x.split()) for x in t[1]) for t in texts}
    assert words == {x.doc_id: x.taken for x in found if x.taken and x.doc_id not in (None, 2000)}


def test_mix_of_nothing(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "a", "")], "doc_id long, source string, text string")
    assert [(r.size, r.target, r.taken) for r in mixing.mix_documents(docs).collect()] == [(0, 0.0, 0)] * 2
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def repaired(rows):
    """Report and repaired lines of one conversation, by trying every edit at every place."""
    rows = sorted(((turn, role or " " if role is None else role, " " if text is None else text) for turn, role, text in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.md5(r[2].encode()).hexdigest()))
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    follows = {"": "user", "s": "user", "u": "assistant", "a": "user"}

    @cache
    def best(i, last, inserted):
        options = []
        if i == len(rows) and last in ("", "a"):
            options.append((0, "", ()))
        if inserted < 3:
            cost, audit, lines = best(i, follows[last][0], inserted + 1)
            options.append((cost + 5, "I" + audit, (follows[last] + ":", *lines)))
        if i < len(rows):
            cost, audit, lines = best(i + 1, last, 0)
            options.append((cost + 2, "D" + audit, lines))
            if faults[i] not in ("blank", "duplicate"):
                _, role, text = rows[i]
                extra = 5 * (faults[i] == "truncated")
                for letter, paid, new in [("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")]:
                    if new[:1] == follows[last][0] or (last == "" and letter == "K" and new[:1] == "s"):
                        cost, audit, lines = best(i + 1, new[0], 0)
                        options.append((cost + paid + extra, letter + audit, (f"{new}:{text}", *lines)))
        return min(options) if options else (10**6, "", ())

    cost, audit, lines = best(0, "", 0)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repairs_are_the_cheapest_of_all_edits(spark):
    # Turns made up for the test, with faults of every kind.
    r = random.Random(1)
    says = ["Why?", "So it is.", "and then", "", " \n", "Yes!  ", "春", None, "x" * 9000 + "."]
    rows = [(c, r.choice([None, *range(12)]), r.choice(["user", "assistant", "user", "assistant", "system", "", None, "tool"]), r.choice(says) if r.random() < 0.6 else f"{r.random()}.")
            for c in [*range(60), None] for _ in range(r.randrange(1, 13))]
    rows += [(100, i, ("user", "assistant", "user")[i % 3], f"{i}." if i % 7 else "Yes.") for i in range(200)] + [(101, 4, "user", "Why?")] * 50
    frame = spark.createDataFrame([(*x, 0) for x in rows], "conv_id long, turn long, role string, text string, block int")
    own = defaultdict(list)
    for c, *row in rows:
        own[c].append(tuple(row))
    report = conversations.repair_conversations(frame).collect()
    assert {x.conv_id: tuple(x)[1:] for x in report} == {c: repaired(x) for c, x in own.items()} and len(report) == len(own)


def test_repair_of_nothing(spark):
    assert conversations.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
