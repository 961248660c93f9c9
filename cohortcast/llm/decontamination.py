"""Find benchmark passages in documents with Wu-Manber multi-pattern search over words.

The patterns are windows of consecutive benchmark words.  A block is two adjacent words.  The shift
table holds, for each block of a pattern, how far the block lies from the pattern's end; a block that
no pattern has allows the longest shift, so most of a text is skipped.  A shift of zero leads to the
bucket of the patterns that end in this block, and each of them is compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast._shipping import ship_with_tasks
from cohortcast.sources.tables import read_table

ship_with_tasks(__name__)

#: Bytes to the words they belong to: 0-9, a-z and all of UTF-8 beyond ASCII stay, A-Z become lower case, the rest parts words.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())

#: Bytes of benchmark text whose patterns are searched for at once; a larger benchmark takes more passes.
PASS_BYTES = 4 << 20


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case."""
    return (text or "").encode("utf-8").translate(WORD_BYTES).split()


class Patterns:
    """Shift tables and suffix buckets of patterns that are all ``length`` words long."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.longest = length - self.block + 1
        self.shift: dict = {}
        self.buckets: dict = {}

    def add(self, pattern: tuple[bytes, ...], item) -> None:
        for end in range(self.block, self.length + 1):
            block = pattern[end - self.block:end]
            key = block[0] if self.block == 1 else block
            self.shift[key] = min(self.shift.get(key, self.longest), self.length - end)
        self.buckets.setdefault(key, {}).setdefault(pattern, set()).add(item)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """(first word, items) of every occurrence of a pattern in ``words``."""
        blocks = words if self.block == 1 else list(zip(words, words[1:], strict=False))
        shift, longest, last = self.shift.get, self.longest, len(blocks)
        at = self.length - self.block
        while at < last:
            block = blocks[at]
            step = shift(block, longest)
            if step:
                at += step
                continue
            start = at + self.block - self.length
            items = self.buckets[block].get(tuple(words[start:start + self.length]))
            if items:
                yield start, items
            at += 1


def patterns_of(items: list[tuple], window: int) -> list[Patterns]:
    """Every window of every item, by length; an item of fewer words is one pattern, one of none has none."""
    by_length: dict[int, Patterns] = {}
    for item, text in items:
        words = words_of(text)
        if words:
            length = min(window, len(words))
            tables = by_length.setdefault(length, Patterns(length))
            for i in range(len(words) - length + 1):
                tables.add(tuple(words[i:i + length]), item)
    return list(by_length.values())


def hits(text: str | None, tables: list[Patterns]) -> tuple[int, list[tuple[int, int]], set]:
    """Number of words, the word spans [start, end) that patterns cover (merged, in order), the items found."""
    words, spans, items = words_of(text), [], set()
    for t in tables:
        for start, found in t.search(words):
            spans.append((start, start + t.length))
            items |= found
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return len(words), merged, items


def _searcher(tables: list[Patterns]):
    """The search as a column function; its tables travel with the tasks."""

    @F.pandas_udf("n_words long, hit_spans array<struct<start:int,end:int>>, items array<string>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [hits(text, tables) for text in batch]
            yield pd.DataFrame({
                "n_words": [n for n, _, _ in rows],
                "hit_spans": [[{"start": a, "end": b} for a, b in spans] for _, spans, _ in rows],
                "items": [sorted(x for x in items if x is not None) for _, _, items in rows],
            })

    return search


def find_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``documents`` with the benchmark passages each text holds.

    New columns: n_words, hit_spans (word positions [start, end) inside any window, merged) and items
    (ids of the items found, as sorted strings); columns of these names are replaced.  A null or empty
    text has no words.  Items with null text or without words match nothing; equal items are all
    reported; an item without an id is found but not named.

    The benchmark goes to the tasks in parts of at most 4 MB of text, so what is sent stays
    bounded; each further part passes over the documents again.
    """
    out = documents.drop("n_words", "hit_spans", "items")
    texts = benchmark.where(F.length("text") > 0).select(F.col("item_id").cast("string").alias("item"), "text")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // PASS_BYTES + 1
    found = []
    for part in range(parts):
        own = texts if parts == 1 else texts.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        search = _searcher(patterns_of([tuple(r) for r in own.toLocalIterator()], window))
        out = out.withColumn(f"_part{part}", search(F.col("text")))
        found.append(f"_part{part}")
    if parts == 1:
        return out.select(*documents.drop("n_words", "hit_spans", "items").columns, "_part0.*")
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*(f"{x}.items" for x in found)))))
    spans = F.array_sort(F.flatten(F.array(*(f"{x}.hit_spans" for x in found))))
    return out.withColumns({"n_words": F.col("_part0.n_words"), "hit_spans": _merged(spans), "items": items}).drop(*found)


def _merged(spans):
    """Sorted spans with overlapping and touching ones made one."""
    last = lambda done: F.element_at(done, -1)
    joined = lambda done, x: F.concat(
        F.slice(done, F.lit(1), F.size(done) - 1),
        F.array(F.struct(last(done).start.alias("start"), F.greatest(last(done).end, x.end).alias("end"))),
    )
    step = lambda done, x: F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1)).end >= x.start), joined(done, x)).otherwise(F.concat(done, F.array(x)))
    return F.aggregate(spans, F.slice(spans, 1, 0), step)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    return find_benchmark(documents.withColumn("_kept", F.struct("*")), benchmark, window).where(F.size("hit_spans") == 0).select("_kept.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies inside 10-word windows of the benchmark, and from which items."""
    found = find_benchmark(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, x: n + x.end - x.start)
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
