"""Tokens, benchmark passages, quality, languages, pages, secrets and shards on small rows with odd ones."""

import hashlib
import os
import random
import zlib

import pytest
import regex
import tiktoken

from cohortcast.llm import byte_bpe, decontamination, html_extraction, language, quality, secret_scan, sharding
from tests.helpers import data_dir

ODD_TEXTS = [None, "", " ", "   a", "a  b   c ", "a \n b\n  c", "it's they'll I'M", "naïve ½ ٣٤ 日本語", "\x00\x1c x \x1c\x1d", "x" * 700, " " * 300, "tail\n"]


def test_tokens_equal_tiktoken_and_decode_to_the_text(spark):
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").collect()]
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS))
    real = tiktoken.Encoding("real", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in byte_bpe.tokenize(rows).collect():
        text = texts[r.doc_id] or ""
        assert r.ids == real.encode_ordinary(text), text
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("pass_bytes", [decontamination.PASS_BYTES, 300])
def test_benchmark_windows_equal_a_plain_search(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontamination, "PASS_BYTES", pass_bytes)
    r = random.Random(1)
    prose = lambda n: " ".join(r.choice("ab cd ef gh é1".split()) for _ in range(n))
    items = [(1, prose(25)), (2, "Ab, cd"), (3, None), (4, "..."), (10, prose(12)), (10, prose(14)), (None, prose(11))]
    texts = [prose(400), None, "", items[0][1].upper().replace(" ", " -- "), f"zz {items[4][1]} zz {items[4][1]}", "ab", "cd" * 4000, f"x {items[6][1]}"]
    words = lambda t: regex.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    got = decontamination.find_benchmark(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'clash' AS items"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    for row in got:
        own, hit, found = words(texts[row.doc_id]), set(), set()
        for item, text in items:
            w = words(text)
            n = min(10, len(w))
            windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
            for i in range(len(own) - n + 1 if n else 0):
                if tuple(own[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= {str(item)} if item is not None else set()
        assert (row.n_words, row["items"]) == (len(own), sorted(found))
        assert {i for s in row.hit_spans for i in range(s.start, s.end)} == hit


def test_quality_and_language_on_held_out_documents(spark):
    folder = data_dir("sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality.document_quality(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    assert (scored.predicted == scored.quality).mean() > 0.97 and scored.score.between(0, 1).all()
    named = language.document_languages(spark, folder).join(documents.select("doc_id", "lang"), "doc_id").where("held_out").toPandas()
    assert (named.lang_pred == named.lang).mean() > 0.98


def test_models_take_odd_texts_and_empty_tables(spark):
    odd = spark.createDataFrame([(i, t, None) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, lang string")
    model = quality.fit_on_labels(odd, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r[0] for r in odd.select(model.score(odd.text)).collect()} == {0.5}
    assert language.fit(odd).mixture("some text") == []
    known = language.fit(spark.createDataFrame([("en", "the thing with that " * 9), ("de", "und der die schön ist " * 9)], "lang string, text string"))
    assert known.mixture("12 34 !") == [] and known.mixture("that thing")[0][0] == "en"
    assert {name for name, _ in known.mixture("the thing with that " * 40 + "und der die schön ist " * 40)} == {"en", "de"}


def test_a_text_may_mix_many_languages(spark):
    letters = ["abcde", "fghij", "klmno", "pqrst", "uvwxy", "αβγδε", "абвгд"]  # made-up languages
    r = random.Random(4)
    prose = lambda own: " ".join("".join(r.choices(own, k=5)) for _ in range(300))
    model = language.fit(spark.createDataFrame([(own, prose(own)) for own in letters], "lang string, text string"))
    found = model.mixture(" ".join(map(prose, letters)))
    assert {name for name, _ in found} == set(letters) and all(abs(share - 1 / 7) < 0.02 for _, share in found)


PAGES = [  # made-up pages
    (f"<nav><a href=/>Home {i}</a></nav><article><h1>Title {i}</h1><p>Some words &amp; more, number {i}.<br>And on.</p></article><footer>Made by us {i}</footer>", f"Title {i}\nSome words & more, number {i}. And on.")
    for i in range(30)
]


def test_pages_keep_their_article(spark):
    model = html_extraction.fit(spark.createDataFrame(PAGES, "html string, text string"))
    assert all(model.extract(html) == text for html, text in PAGES)
    assert [model.extract(x) for x in (None, "", "<p", "<!-- x")] == [""] * 4
    page = html_extraction.blocks('<div class="a>b">x &lt;b&gt;<script>"</p>"</script>  y<p>z <b>w</b></p><!-- n --></div>tail<p cut')
    assert [b.text for b in page] == ["x <b> y", "z w", "tail"] and "a" in page[0].within


def test_secrets_are_told_from_digests(spark):
    r = random.Random(2)  # all secrets are made up for the test
    value = lambda: "".join(r.choices("0123456789abcdef", k=40))
    lead = lambda secret: 'here token = "' if secret else "see commit "
    labelled = [(lead(s) + value(), "a.py", len(lead(s)), len(lead(s)) + 40, s) for s in (True, False) * 100]
    texts = [f'é token = "{value()}" end', f"in commit {value()} end", None, ""]
    found = secret_scan.find_secrets(
        spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string"),
        spark.createDataFrame(labelled, "text string, path string, start int, end int, is_secret boolean"),
    ).collect()
    assert [(x.doc_id, texts[0][x.start:x.end]) for x in found] == [(0, texts[0][11:51])]
    assert found[0].secret_sha256 == hashlib.sha256(texts[0][11:51].encode()).hexdigest()


def test_unquoted_assigned_values_are_judged(spark):
    r = random.Random(3)  # all secrets are made up for the test
    value = lambda n: "".join(r.choices("ABCDEFGHabcdefgh0123456789", k=n))
    lead = lambda secret: "export API_TOKEN=" if secret else "BUILD_COMMIT="
    labelled = [(lead(s) + value(n), None, len(lead(s)), len(lead(s)) + n, s) for s in (True, False) * 60 for n in (12, 40)]
    secrets = [value(40), value(12), value(24), value(14)]
    texts = [f"AWS_SECRET_ACCESS_TOKEN={secrets[0]}\nA=1", f"API_TOKEN={secrets[1]}", f"https://a.example.com/?page=2&token={secrets[2]}&x=1", f"token: {secrets[3]}", f"BUILD_COMMIT={value(40)}"]
    found = secret_scan.find_secrets(
        spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string"),
        spark.createDataFrame(labelled, "text string, path string, start int, end int, is_secret boolean"),
    ).collect()
    assert sorted((x.doc_id, texts[x.doc_id][x.start:x.end]) for x in found) == list(enumerate(secrets))


def test_shards_have_no_gaps_and_only_the_new_one_gains(spark):
    rows = [(i, "é" * (i % 5)) for i in range(3000)] + [(5, "again"), (None, None), (None, None)]
    tree = sharding.even_tree(2, 2, 4)
    got = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), tree, sharding.with_new_region(tree)).collect()
    assert len(got) == len(rows) and {x.shard for x in got} == set(range(16))
    for shard in range(16):
        own = [x for x in got if x.shard == shard]
        assert sorted(x.slot for x in own) == list(range(len(own))) and 120 < len(own) < 260
    assert all(x.grown_shard in (x.shard, 16) for x in got) and 100 < sum(x.grown_shard == 16 for x in got) < 260
    assert all((x.size, x.text_crc32) == (2 * (x.doc_id % 5) + 1, zlib.crc32(("é" * (x.doc_id % 5)).encode())) for x in got if x.doc_id not in (5, None))
    heavier = sharding.place(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", (((3.0, 1.0),), ((0.0, 1.0),)))
    assert {r.shard for r in heavier.collect()} == {0, 1, 3}


def test_secrets_without_usable_labels(spark):
    text = 'token = "0f3a9c1b7d5e2468ace013579bdf"'  # made up for the test
    documents = spark.createDataFrame([(1, text, None), (2, None, None)], "doc_id long, text string, source string")
    found = lambda *labels: secret_scan.find_secrets(
        documents, spark.createDataFrame([(text, None, *x) for x in labels], "text string, path string, start int, end int, is_secret boolean")
    ).count()
    assert found() == found((9, 37, False)) == found((None, 37, True), (9, 37, None), (9, 999, True)) == 0
    assert found((9, 37, True), (None, None, False)) == 1


def test_the_dictionary_counts_all_documents(spark):
    texts = ["Common words common"] * 3 + ["rare words"] * 2 + ["single", None, ""] + ["other"] * 4000
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert secret_scan.common_words(documents) == {"words", "other"}
    assert secret_scan.common_words(documents.where("doc_id < 8")) == {"common", "rare", "words"}
    assert secret_scan.common_words(documents.limit(0)) == frozenset()
