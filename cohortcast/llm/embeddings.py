"""Near-duplicate embeddings with product quantisation over coarse inverted lists.

Vectors of length one are filed under their nearest coarse centre, and what is left of them is coded in
subspaces by the nearest entries of small codebooks.  A query looks up its distances to all codebook
entries once and adds them up for each code; only vectors that this lower bound lets through are
compared exactly.  The triangle inequality bounds both which lists can hold a partner and how far a code
can be off, so the search finds every pair, not only most.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast._shipping import ship_with_tasks
from cohortcast.llm.common import bounded_sample
from cohortcast.llm.components import connected_components
from cohortcast.session import ensure_checkpoint_dir
from cohortcast.sources.tables import read_table

ship_with_tasks(__name__)

#: Vectors the centres and codebooks are fitted on, at most, and centres at most; every vector is filed.
MOST_SAMPLED, MOST_LISTS = 20_000, 512

SUBSPACES, CODES, ROUNDS = 8, 64, 8

#: Vectors of a list that meet in one block; longer lists are cut into more blocks.
BLOCK = 2_048

SLACK = 1e-6


def unit(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors of length one, the shorter ones ending in zeros."""
    rows = np.zeros((len(vectors), width))
    for row, v in zip(rows, vectors, strict=True):
        row[:len(v)] = v
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def centres_of(rows: np.ndarray, k: int, seed: int) -> np.ndarray:
    """k-means centres; a centre that loses all its rows stays where it is."""
    rng = np.random.default_rng(seed)
    centres = rows[rng.choice(len(rows), min(k, len(rows)), replace=False)].copy()
    for _ in range(ROUNDS):
        nearest = squared_distances(rows, centres).argmin(1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


@dataclass(frozen=True)
class Index:
    width: int
    centres: np.ndarray
    books: tuple[np.ndarray, ...]

    def parts(self, rows: np.ndarray) -> list[np.ndarray]:
        return np.array_split(rows, SUBSPACES, axis=1)

    def file(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(list, codes, how far the coded vector is off) for vectors of length one."""
        own = squared_distances(rows, self.centres).argmin(1)
        left = self.parts(rows - self.centres[own])
        codes = np.stack([squared_distances(p, b).argmin(1) for p, b in zip(left, self.books, strict=True)], 1)
        coded = np.hstack([b[c] for b, c in zip(self.books, codes.T, strict=True)])
        return own, codes, np.linalg.norm(np.hstack(left) - coded, axis=1)

    def probes(self, rows: np.ndarray, radius: float) -> list[np.ndarray]:
        """For each vector, the lists that can hold one within ``radius``.

        A vector filed under another centre lies beyond the plane half-way to it.
        """
        far = squared_distances(rows, self.centres)
        own = far.argmin(1)
        apart = np.sqrt(squared_distances(self.centres, self.centres))[own]
        beyond = (far - far[np.arange(len(rows)), own][:, None]) / np.maximum(2 * apart, 1e-12)
        return [np.flatnonzero(x) for x in (beyond <= radius + SLACK) | (far == far.min(1, keepdims=True))]

    def bounds(self, queries: np.ndarray, own: int, codes: np.ndarray, off: np.ndarray) -> np.ndarray:
        """Least possible distance of each query to each coded vector of list ``own``, by table lookup."""
        total = np.zeros((len(queries), len(codes)))
        for part, book, code in zip(self.parts(queries - self.centres[own]), self.books, codes.T, strict=True):
            total += squared_distances(part, book)[:, code]
        return np.sqrt(total) - off


def fit(vectors: DataFrame) -> Index | None:
    """Fit centres and codebooks on a sample of ``vectors`` (point, embedding); None if there are none."""
    size = vectors.agg(F.count("point"), F.max(F.size("embedding"))).first()
    if not size[0]:
        return None
    sample = unit(bounded_sample(vectors, "point", MOST_SAMPLED).toPandas().embedding, size[1])
    centres = centres_of(sample, max(1, min(MOST_LISTS, int(size[0] ** 0.5))), 1)
    left = sample - centres[squared_distances(sample, centres).argmin(1)]
    return Index(size[1], centres, tuple(centres_of(p, CODES, 2) for p in np.array_split(left, SUBSPACES, axis=1)))


def _compare(index: Index, least: float):
    """Count the links of each query in a block and join what is linked there to one root."""
    radius = float(np.sqrt(max(2 - 2 * least, 0)))

    def block(key: tuple, queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        q, x = unit(queries.embedding, index.width), unit(members.embedding, index.width)
        _, codes, off = index.file(x)
        near = index.bounds(q, key[1], codes, off) <= radius + SLACK
        linked = np.zeros_like(near)
        rows = np.flatnonzero(near.any(1))
        columns = np.flatnonzero(near.any(0))
        linked[np.ix_(rows, columns)] = near[np.ix_(rows, columns)] & (q[rows] @ x[columns].T >= least)
        query, member = queries.point.to_numpy(), members.point.to_numpy()
        linked |= query[:, None] == member
        links = linked @ members.copies.to_numpy()
        # The smallest point that links reach within the block stands for all of them.
        root, before = query.copy(), None
        highest = np.iinfo(np.int64).max
        while before is None or (root != before).any():
            before = root
            reached = np.where(linked, root[:, None], highest).min(0, initial=highest)
            reached = np.minimum(reached, member)
            root = np.minimum(root, np.where(linked, reached, highest).min(1, initial=highest))
        touched = linked.any(0)
        return pd.DataFrame({
            "point": np.concatenate([query, member[touched]]), "links": np.concatenate([links, np.zeros(touched.sum(), np.int64)]),
            "root": np.concatenate([root, reached[touched]]),
        })

    return block


def linked_vectors(points: DataFrame, least: float) -> DataFrame:
    """(point, links, root) for distinct ``points`` (point, label, embedding, copies): links counts all
    copies of linked vectors, its own included, and root is one of the vectors linked in a block.
    """
    index = fit(points)
    schema = "point long, links long, root long"
    if index is None:
        return points.sparkSession.createDataFrame([], schema)
    radius = float(np.sqrt(max(2 - 2 * least, 0)))

    @F.pandas_udf("own int, probes array<int>")
    def place(vectors: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in vectors:
            rows = unit(batch, index.width)
            yield pd.DataFrame({"own": squared_distances(rows, index.centres).argmin(1), "probes": index.probes(rows, radius)})

    placed = points.withColumn("at", place("embedding")).select("*", "at.*").drop("at").checkpoint()
    members = placed.select("label", F.col("own").alias("list"), "point", "embedding", "copies")
    queries = placed.select("label", F.explode("probes").alias("list"), "point", "embedding")
    key = ["label", "list"]
    cut = lambda rows, name: rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name))
    cuts = cut(members, "members").join(cut(queries, "queries"), key)
    # A long list is cut on both sides, and every cut of the one side meets every cut of the other.
    dealt = lambda rows, own, other: rows.join(cuts, key).select(
        *rows.columns, F.pmod(F.xxhash64("point"), F.col(own)).alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
    )
    block = [*key, "members", "queries"]
    asking, asked = (x.toDF(*x.columns) for x in (dealt(queries, "queries", "members"), dealt(members, "members", "queries")))
    sides = asking.groupBy(block).cogroup(asked.groupBy(block))
    return sides.applyInPandas(_compare(index, least), schema)


def near_duplicates(embeddings: DataFrame, least: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``embeddings``.

    Rows link if their labels are equal and their cosine is at least ``least``.  ``n_links`` counts the
    other rows linked directly, ``component_id`` is the smallest vec_id that links reach, and ``kept``
    marks the row that stands for its component.  Equal vectors are compared as one.  A row with a null
    label, or a vector that is null, empty, zero or not finite, links with nothing.  Shorter vectors count
    as ending in zeros.  Other columns are not read.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.col("label").isNotNull() & F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.select("vec_id", "label", "embedding", F.when(sound, F.xxhash64("label", "embedding")).alias("point"))
    same = rows.where("point is not null").groupBy("point").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first"), F.any_value("label").alias("label"), F.any_value("embedding").alias("embedding")
    ).checkpoint()
    found = linked_vectors(same.drop("first"), least).checkpoint()
    links = found.groupBy("point").agg((F.sum("links") - 1).alias("n_links"))
    stars = connected_components(found, "point", "root")
    roots = same.join(stars, same.point == stars.node, "left").select("point", "first", F.coalesce("root", "point").alias("root"))
    least_id = roots.groupBy("root").agg(F.min("first").alias("component"))
    known = roots.join(least_id, "root").join(links, "point").select("point", "n_links", "component")
    out = rows.select("vec_id", "point").join(known, "point", "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.cast("long").alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding, at a cosine of 0.98 or more."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))
