"""Near-duplicate documents by SimHash fingerprints, found with multi-index hashing.

A fingerprint condenses a text's word shingles into 64 bits; similar texts differ in few bits.  Each
distinct fingerprint is filed under the values of its three segments.  To find the neighbours of a
fingerprint, every value within a small Hamming ball of its segments is looked up, and the whole
distance is checked on what the lookups return.  If two fingerprints differ in at most ``d`` bits, some
segment ``i`` differs in at most ``r_i`` bits when the radii add up to ``d - 2``, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast._shipping import ship_with_tasks
from cohortcast.llm.components import connected_components
from cohortcast.session import ensure_checkpoint_dir
from cohortcast.sources.tables import read_table

ship_with_tasks(__name__)

#: First bit and width of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of a text as a signed 64-bit number; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A shingle is ``words``
    of them joined by spaces (all of them in a shorter text), hashed by XXH64 with seed 42; repeated
    shingles count each time.  A bit is 1 if it is set in more than half of the hashes.
    """
    found = (text or "").encode("utf-8").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(found) - words + 1, 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[len(found) - n:].tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        counts += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def with_fingerprints(rows: DataFrame, words: int, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``rows`` with the SimHash of ``text`` as a long in column ``name``."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, words) for t in batch], dtype="int64")

    return rows.withColumn(name, simhash(F.col(text)))


def _radii(most_bits: int) -> list[int]:
    """Radii per segment that add up to ``most_bits - 2``; -1 leaves a segment out."""
    spare = most_bits + 1 - len(SEGMENTS)
    return [(spare + len(SEGMENTS) - 1 - i) // len(SEGMENTS) for i in range(len(SEGMENTS))]


def linked_fingerprints(prints: DataFrame, most_bits: int) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints in column ``fp``, a < b, that differ in at most ``most_bits`` bits."""
    filed = lambda i, value: F.struct(F.lit(i).alias("segment"), value.alias("value"))
    tables, probes = [], []
    for i, ((at, width), radius) in enumerate(zip(SEGMENTS, _radii(most_bits), strict=True)):
        if radius >= 0:
            value = F.shiftrightunsigned("fp", at).bitwiseAND(F.lit((1 << width) - 1))
            tables.append(filed(i, value))
            ball = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
            probes += [filed(i, value.bitwiseXOR(F.lit(mask))) for mask in ball]
    table = prints.select(F.col("fp").alias("b"), F.inline(F.array(*tables)))
    probe = prints.select(F.col("fp").alias("a"), F.inline(F.array(*probes)))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)
    same = (probe.segment == table.segment) & (probe.value == table.value)
    return probe.join(table, same & near).select("a", "b").distinct()


def near_duplicates(documents: DataFrame, words: int = 5, most_bits: int = 3) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of each row of ``documents``.

    Returns doc_id, fingerprint, component_id and text_hash (XXH64 of the text).  ``component_id`` is
    the smallest doc_id that links reach, the document's own included; a link joins fingerprints that
    differ in at most ``most_bits`` bits.  Equal texts have one fingerprint and are compared as one,
    however many they are.  Null and empty texts have fingerprint 0 and link like others.  A row
    without doc_id is linked too; its component is null if no member has an id.  Other columns are
    not read.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = with_fingerprints(documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), words, name="fp")
    rows = rows.drop("text").checkpoint()
    prints = rows.groupBy("fp").agg(F.min("doc_id").alias("first")).checkpoint()
    found = connected_components(linked_fingerprints(prints.select("fp"), most_bits))
    members = prints.join(found, prints.fp == found.node, "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    least = members.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = members.join(least, "root").select("fp", "component_id")
    fingerprint_hex = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return rows.join(classes, "fp").select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "text_hash")


def drop_near_duplicates(documents: DataFrame, words: int = 5, most_bits: int = 3) -> DataFrame:
    """``documents`` with one row left of each near-duplicate component: the one with the smallest doc_id.

    If several rows share that id, the smallest text hash decides, and of equal rows one stays.
    Components without any doc_id keep one row too.  All columns are kept as they are.
    """
    found = near_duplicates(documents, words, most_bits)
    # Without an id, fingerprints tell the components apart only if they are equal.
    component = F.coalesce(F.col("component_id").cast("string"), F.col("fingerprint"))
    ranked = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    first = found.groupBy(component.alias("component")).agg(F.min(ranked).alias("first")).select("first.id", "first.hash")
    copies = found.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).count()
    same = lambda x, y: x.id.eqNullSafe(y.id) & (x.hash == y.hash)
    kept = first.join(copies, same(first, copies)).select(first.id, first.hash, "count").checkpoint()
    chosen = lambda some: documents.join(some, documents.doc_id.eqNullSafe(some.id) & (F.xxhash64(documents.text) == some.hash), "left_semi")
    return chosen(kept.where("count = 1")).unionByName(chosen(kept.where("count > 1")).dropDuplicates(["doc_id", "text"]))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document (4-word shingles, at most 4 bits apart)."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4, most_bits=4).drop("text_hash")
