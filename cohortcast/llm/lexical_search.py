"""Rank documents for search texts by the words they share (BM25 in whole numbers), a term at a time.

Each task indexes its own documents batch by batch and runs every search over them.  A search goes
through its terms from the rarest to the most frequent and adds their scores up in accumulators, one for
each document met.  Once the terms that are left can't lift a new document to the k-th best score so
far, no more accumulators are opened; those there are go on to their exact scores.  The k best of every
task then meet in one ranking.

The searches travel to the tasks in blocks of bounded size; each block reads the documents twice, for
the terms' document counts and for the scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortcast._shipping import ship_with_tasks
from cohortcast.session import ensure_checkpoint_dir
from cohortcast.sources.tables import read_table

ship_with_tasks(__name__)

#: Text of the searches sent to the tasks at once, in bytes.
BLOCK_BYTES = 16_000_000

#: A-Z in lower case; ASCII signs other than letters and digits as a space; other bytes as they are.
FOLDED = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order: runs of letters, digits and characters beyond ASCII."""
    return text.translate(FOLDED).split() if text else []


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


class Searches:
    """A block of searches: the terms of each, numbered across the block, and how often it has them."""

    def __init__(self, texts: list[bytes | None]):
        own = [Counter(terms(t)) for t in texts]
        self.numbers = {t: i for i, t in enumerate(dict.fromkeys(t for o in own for t in o))}
        self.terms = [np.array([self.numbers[t] for t in o], np.int64) for o in own]
        self.repeats = [np.array(list(o.values()), np.int64) for o in own]

    def rank_by(self, counts: dict[int, int], documents: int) -> None:
        """Weigh each term by its rarity among ``documents``, and put the rarest first."""
        frequency = np.array([counts.get(i, 0) for i in range(len(self.numbers))], np.int64)
        weights = np.array([int(1000 * math.log((2 * documents + 2) / (2 * int(f) + 1))) for f in frequency], np.int64)
        order = [np.argsort(frequency[own], kind="stable") for own in self.terms]
        self.terms = [own[o] for own, o in zip(self.terms, order, strict=True)]
        self.weights = [weights[own] * r[o] for own, r, o in zip(self.terms, self.repeats, order, strict=True)]


class Postings:
    """The documents of a batch by term, with the score that each gives per unit of the term's weight."""

    def __init__(self, texts: list[bytes | None], numbers: dict[bytes, int], documents: int, words: int):
        found, times, lengths = [], [], []
        for text in texts:
            own = terms(text)
            lengths.append(len(own))
            known, repeats = np.unique(np.array([numbers[t] for t in own if t in numbers], np.int64), return_counts=True)
            found.append(known)
            times.append(repeats)
        self.size = len(texts)
        rows = np.repeat(np.arange(self.size), [len(f) for f in found])
        term, tf = (np.concatenate([np.empty(0, np.int64), *x]) for x in (found, times))
        length = 75 + 25 * np.array(lengths, np.int64) * documents // max(words, 1)
        order = np.argsort(term, kind="stable")
        self.rows, tf, term = rows[order], tf[order], term[order]
        self.points = 1_000_000_000 * tf // (1000 * tf + 12 * length[self.rows])
        self.starts = np.searchsorted(term, np.arange(len(numbers) + 1))
        self.most = np.zeros(len(numbers), np.int64)
        np.maximum.at(self.most, term, self.points)

    def scores(self, own: np.ndarray, weights: np.ndarray, k: int, floor: int) -> np.ndarray:
        """The score of each document of the batch for a search; exact for all that can be among its ``k`` best.

        ``own`` are the search's terms, rarest first.  ``floor`` is the k-th best score in earlier batches.
        """
        total = np.zeros(self.size, np.int64)
        left = np.cumsum((weights * self.most[own])[::-1])[::-1]
        kept = None
        for term, weight, most in zip(own, weights, left, strict=True):
            rows, points = (x[self.starts[term]:self.starts[term + 1]] for x in (self.rows, self.points))
            if kept is None and most < max(floor, np.partition(total, -k)[-k] if self.size >= k else 0):
                kept = total > 0
            if kept is not None:
                rows, points = rows[kept[rows]], points[kept[rows]]
            total[rows] += weight * points
        return total


def _best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """The first ``k`` of (score, without id, id) columns: highest score, then smallest id, rows without an id last."""
    order = np.lexsort((found[2], found[1], -found[0]))[:k]
    return [x[order] for x in found]


def _document_counts(documents: DataFrame, shared) -> tuple[dict[int, int], int, int]:
    """In how many documents each term occurs, how many documents have any term, and the number of all their terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        within: Counter[int] = Counter()
        for batch in batches:
            for text in _texts(batch):
                own = terms(text)
                within[-1] += bool(own)
                within[-2] += len(own)
                within.update(numbers[t] for t in numbers.keys() & set(own))
        yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.int64()) for x in (within.keys(), within.values())], ["term", "n"])

    found = documents.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    counts = {r.term: r.n for r in found.collect()}
    return counts, counts.pop(-1, 0), counts.pop(-2, 0)


def _search_block(documents: DataFrame, items: list, k: int) -> DataFrame:
    """The ``k`` best documents of every task for each of ``items``: search (its number here), doc_id and score."""
    context = documents.sparkSession.sparkContext
    searches = Searches([None if r.text is None else r.text.encode() for r in items])
    # Plain values travel: tasks may run where this package is not installed.
    shared = context.broadcast(searches.numbers)
    counts, n_documents, n_words = _document_counts(documents, shared)
    shared.unpersist()
    searches.rank_by(counts, n_documents)
    weighted = context.broadcast((searches.numbers, searches.terms, searches.weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, searched, searched_weights = weighted.value
        best = [[np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.int64)] for _ in searched]
        for batch in batches:
            ids = batch.column("doc_id")
            missing, ids = (np.asarray(x) for x in (ids.is_null(), ids.fill_null(0)))
            postings = Postings(_texts(batch), numbers, n_documents, n_words)
            for i, (own, weights) in enumerate(zip(searched, searched_weights, strict=True)):
                floor = int(best[i][0][-1]) if len(best[i][0]) == k else 1
                scores = postings.scores(own, weights, k, floor)
                rows = np.flatnonzero(scores >= floor)
                if len(rows):
                    best[i] = _best([np.concatenate(x) for x in zip(best[i], (scores[rows], missing[rows], ids[rows]), strict=True)], k)
        number = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        score, missing, ids = (np.concatenate([b[j] for b in best]) for j in range(3))
        yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(ids, mask=missing), pa.array(score)], ["search", "doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "search int, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores for each item's text: item_id, rank (from 1), doc_id and score.

    Only scores above 0 count; of equal ones the smaller doc_id ranks first, rows without an id last.
    Repeated document rows are documents of their own.  Repeated item rows are one search; items that share
    an id but not a text are searches of their own.  Null and empty texts find nothing and are not found;
    empty tables give an empty result; other columns are not read.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    items = items.select("item_id", "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        order = Window.partitionBy("search").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
        ranked = _search_block(documents, own, k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = documents.sparkSession.createDataFrame(
            [(i, r.item_id) for i, r in enumerate(own)], f"search int, item_id {items.schema['item_id'].dataType.simpleString()}")
        # Written before the next block starts, so that only one block's searches are out at a time.
        ranked = ranked.join(names, "search").select("item_id", "rank", "doc_id", "score").checkpoint()
        found = ranked if found is None else found.union(ranked)
    return found


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents closest to each benchmark item by their words."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), 20)
