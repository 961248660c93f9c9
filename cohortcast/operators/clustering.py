"""k-means clustering of panel rows on their statistics, unscaled.

Points with equal coordinates are first combined into one weighted point, so each refinement
round scans the distinct points, not the panel.  For integer statistics the number of distinct
points is bounded by the value ranges, whatever the size of the data.

Assignment to the nearest centre is a literal expression over the k centres (see
:func:`cohortcast.functions.columns.nearest_centre`): no join and no shuffle.  For refinement the points
lie in cached blocks of arrays, and a round collects at most k sums per block on the driver.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from cohortcast._shipping import ship_with_tasks
from cohortcast.functions.columns import nearest_centre, quote_name

ship_with_tasks(__name__)

# Point-to-centre distances that make a task of a refinement round worthwhile, and those that make it long.
LEAST_DISTANCES, MOST_DISTANCES = 100_000, 50_000_000

# Rounding errors of distances stay below this share of them.
SLACK = 1e-9

# Points near a border between clusters that a task takes at most, and one in how many points they may be.
BORDER_POINTS, BORDER_SHARE = 500_000, 2

# For how many steps of the centres a border may last, and how many make it worthwhile.
STEPS = [2.0 ** (i / 4) for i in range(6, 42)]
ENOUGH_STEPS = 4

# Points that lie in one block, and the points of a block that are measured at a time.
BLOCK, MEASURED = 65_536, 16_384

# At least every so many rounds, all points are measured and their labels kept.
KEEP = 16

Centres = list[tuple[int, tuple[float, ...]]]


@dataclass
class KMeansResult:
    centres: Centres
    counts: dict[int, int]
    rounds: int
    converged: bool


def load_centres(df: DataFrame, features: Sequence[str], id_col: str = "cluster") -> Centres:
    """Read a centre table (one row per centre) into literals."""
    rows = df.select(id_col, *features).collect()
    seen = {}
    for r in rows:
        # A centre with a missing coordinate has no distance to any point, so it is never
        # nearest; it is kept (as an empty cluster) rather than dropped.
        seen[int(r[0])] = tuple(None if v is None else float(v) for v in r[1:])
    return sorted(seen.items())


def centres_frame(spark: SparkSession, centres: Centres, features: Sequence[str],
                  id_col: str = "cluster") -> DataFrame:
    """A centre table with an explicit id column (the id is never a row position)."""
    schema = ", ".join([f"{id_col} int"] + [f"`{f}` double" for f in features])
    return spark.createDataFrame([(cid, *vals) for cid, vals in centres], schema)


def assign_clusters(df: DataFrame, features: Sequence[str], centres: Centres,
                    out_col: str = "cluster") -> DataFrame:
    """Label each row with the id of its nearest centre; ties go to the lower id."""
    return df.withColumn(out_col, nearest_centre(features, centres))


def weighted_points(df: DataFrame, features: Sequence[str], weight: str = "_w", keys: Sequence[str] = ()) -> DataFrame:
    """Distinct points (of each of ``keys``) with their multiplicity; null coordinates are left out."""
    return (
        df.select(*keys, *[F.col(f).cast("double").alias(f) for f in features])
        .na.drop(subset=list(features))
        .groupBy(*keys, *features)
        .agg(F.count(F.lit(1)).alias(weight))
    )


def _spread(pts: DataFrame, n_centres: int, keys: Sequence[str] = ()) -> DataFrame:
    """Persist the points in partitions sized by a round's work, distinct points times centres.

    A small problem runs in one task per round, a larger one in one wave of tasks, and only once each of
    these has a second or more to do are there more of them.  In a partition, points of equal ``keys`` are together.
    """
    pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    work = pts.count() * max(1, n_centres)
    parts = max(1, min(work // LEAST_DISTANCES, pts.sparkSession.sparkContext.defaultParallelism), work // MOST_DISTANCES)
    if parts == pts.rdd.getNumPartitions() and not keys:
        return pts
    sized = pts.repartition(parts)
    sized = (sized.sortWithinPartitions(*keys) if keys else sized).persist(StorageLevel.MEMORY_AND_DISK)
    sized.count()
    pts.unpersist()
    return sized


def _mean(row, features: Sequence[str]) -> tuple[float, ...]:
    """The mean point of a summary row with weight ``_n`` and exact sums ``_s0``, ``_s1``, ..."""
    return tuple(float(row[f"_s{i}"] / int(row["_n"])) for i in range(len(features)))


def _exact_sums(features: Sequence[str], weight: str) -> list[Column]:
    """Weight and decimal coordinate sums: the same numbers whatever the order of rows."""
    return [F.sum(weight).alias("_n"), *[
        F.sum((F.col(weight) * F.col(f)).cast("decimal(38,18)")).alias(f"_s{i}") for i, f in enumerate(features)]]


def cluster_means(df: DataFrame, features: Sequence[str], cluster: str = "cluster") -> Centres:
    """The mean of each cluster's rows as a centre; clusters without rows have none."""
    rows = (df.filter(F.col(cluster).isNotNull()).withColumn("_w", F.lit(1))
            .groupBy(cluster).agg(*_exact_sums(features, "_w")).collect())
    return sorted((int(r[cluster]), _mean(r, features)) for r in rows)


def _centre_lists(spark: SparkSession, features: Sequence[str], centres: Mapping[int, Centres], run: str) -> DataFrame:
    """One row per run with its centres as a list; bounded by runs times centres and not by the data."""
    names = [f"x{i}" for i in range(len(features))]
    point = pa.struct([("id", pa.int32()), *[(n, pa.float64()) for n in names]])
    return spark.createDataFrame(pa.table({
        run: pa.array([r for r, cs in centres.items() if cs], pa.int32()),
        "_centres": pa.array([[{"id": c, **dict(zip(names, xs))} for c, xs in cs] for cs in centres.values() if cs], pa.list_(point)),
    }))


def _list_distances_sql(features: Sequence[str]) -> str:
    """SQL for the squared distances to each of ``_centres``."""
    gaps = [f"({quote_name(f)} - c.x{i})" for i, f in enumerate(features)]
    return f"transform(_centres, c -> {' + '.join(f'{g} * {g}' for g in gaps)})"


def assign_in_runs(df: DataFrame, features: Sequence[str], centres: Mapping[int, Centres], run: str = "run") -> DataFrame:
    """Label each row with the nearest centre of its run, and the squared distance to it.

    Adds ``cluster`` (ties go to the lower id) and ``distance2``.  Centres need every coordinate; rows of a
    run without centres drop.
    """
    lists = _centre_lists(df.sparkSession, features, centres, run)
    nearest = F.array_min(F.arrays_zip(F.expr(_list_distances_sql(features)).alias("d"), F.col("_centres.id").alias("id")))
    labelled = df.join(F.broadcast(lists), run).withColumn("_nearest", nearest)
    return labelled.select(*df.columns, F.col("_nearest.id").alias("cluster"), F.col("_nearest.d").alias("distance2"))


def _drift(now: Centres, then: Centres) -> float:
    """How far the farthest centre has moved."""
    return max((math.dist(a, b) for (_, a), (_, b) in zip(now, then, strict=True) if None not in a), default=0.0)


def _reach(drift: float) -> float:
    """The gaps that a drift of the centres may close, up to the next power of two.

    Being few, the powers let rounds share their generated code.
    """
    return 2.0 ** math.ceil(math.log2(2 * drift)) if drift else 0.0


def _table(centres: Centres, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates and ids of ``width`` centres; NaN where there is no coordinate or no centre."""
    table, ids = np.full((width, len(centres[0][1])), np.nan), np.zeros(width, np.int32)
    for j, (cluster, xs) in enumerate(centres):
        ids[j], table[j] = cluster, [np.nan if x is None else x for x in xs]
    return table, ids


def _nearest(xs: Sequence[np.ndarray], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of the nearest centre, ties to the first, and the squared distances to the nearest two."""
    first = np.full(len(xs[0]), np.inf)
    second, at = first.copy(), np.zeros(len(first), np.int64)
    for j, centre in enumerate(table):
        square = 0.0
        for x, c in zip(xs, centre):
            gap = x - c
            square = square + gap * gap
        closer = square < first
        second = np.fmin(second, np.where(closer, first, square))
        at[closer] = j
        first = np.fmin(first, square)
    return at, first, second


def _moves(now: Centres, then: Centres) -> np.ndarray:
    """How far each centre has moved."""
    return np.array([0.0 if None in a else math.dist(a, b) for (_, a), (_, b) in zip(now, then, strict=True)])


def _steps_to_change(xs: Sequence[np.ndarray], table: np.ndarray, at: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """How many ``steps`` of the centres it takes at least until a point can have another nearest centre."""
    def distance(j):
        return np.sqrt(sum((x - table[j, i]) ** 2 for i, x in enumerate(xs)))

    own, least = distance(at), np.full(len(at), np.inf)
    for j in range(len(table)):
        other = distance(j)
        least = np.fmin(least, np.where(at == j, np.inf, (other - own - SLACK * (1 + own + other)) / (steps[j] + steps[at])))
    return least


def _labeller(features: Sequence[str], run: str | None, runs: Sequence[int], table: np.ndarray, ids: np.ndarray, changed: bool,
              steps: np.ndarray | None = None):
    """Labels Arrow batches of points with the nearest centre of their run; ties go to the first."""
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            xs = [batch.column(f).to_numpy(zero_copy_only=False) for f in features]
            row = np.searchsorted(runs, batch.column(run).to_numpy(zero_copy_only=False)) if run else np.zeros(len(xs[0]), np.int64)
            at, first, second, last = np.empty_like(row), *np.empty((3, len(row)))
            for r in np.unique(row):
                own = np.flatnonzero(row == r)
                points = [x[own] for x in xs]
                at[own], first[own], second[own] = _nearest(points, table[r])
                if not changed:
                    last[own] = _steps_to_change(points, table[r], at[own], steps[r])
            new = pa.array(ids[row, at], pa.int32(), mask=np.isinf(first))
            if changed:
                batch = pa.RecordBatch.from_arrays([*batch.columns, new], [*batch.schema.names, "_new"])
                yield batch.filter(pc.not_equal(batch.column("_k"), new))
            else:
                first, second = np.sqrt(first), np.sqrt(second)
                alone = np.isinf(second)
                second[alone] = 0.0
                gap = np.where(alone, np.inf, second - first - SLACK * (1 + first + second))
                within = pa.array(np.searchsorted(STEPS, last), pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, new, pa.array(gap), pa.array(last), within],
                                                 [*batch.schema.names, "_k", "_gap", "_steps", "_within"])

    return label


def _moved(result: KMeansResult, sums: Mapping[int, Mapping], features: Sequence[str]) -> KMeansResult:
    """The next round's centres, from the weight and coordinate sums of each cluster."""
    centres = [(c, _mean(sums[c], features) if c in sums else xs) for c, xs in result.centres]
    counts = {c: int(sums[c]["_n"]) if c in sums else 0 for c, _ in centres}
    return KMeansResult(centres, counts, result.rounds + 1, converged=centres == result.centres)


def _correct(sums: dict, row: Mapping, names: Sequence[str], *run: int) -> None:
    """Take the points of a summary ``row`` from the cluster ``_k`` and add them to ``_new``."""
    with localcontext(prec=80):
        for cluster, sign in ((row["_k"], -1), (row["_new"], 1)):
            own = sums.setdefault((*run, cluster), dict.fromkeys(names, 0))
            for n in names:
                own[n] += sign * row[n]


@dataclass
class _Border:
    """Where a run stood in its last full round, and for how many of its ``steps`` the points fetched suffice."""

    then: Centres
    steps: np.ndarray
    lasts: float
    sums: dict

    def rounds(self, points: pa.Table, features: Sequence[str], result: KMeansResult, max_rounds: int) -> tuple[KMeansResult, Centres]:
        """Rounds until the run settles or its centres have moved too far; also gives the centres before the last."""
        points = points.sort_by("_steps")
        xs, lasts, start = [points[f].to_numpy() for f in features], points["_steps"].to_numpy(), points["_k"].to_numpy()
        names = ["_n", *[f"_s{i}" for i in range(len(xs))]]
        sums = {(c,): dict(row) for c, row in self.sums.items()}
        label, before = start, self.then
        while not result.converged and result.rounds < max_rounds:
            taken = (_moves(result.centres, self.then) / self.steps).max() * (1 + SLACK)
            if taken > self.lasts:
                break
            before = result.centres
            table, ids = _table(before, len(before))
            open_ = np.searchsorted(lasts, taken, "right")
            new = start.copy()
            new[:open_] = ids[_nearest([x[:open_] for x in xs], table)[0]]
            changed = np.flatnonzero(new != label)
            moves = points.select(names).take(pa.array(changed))
            moves = moves.append_column("_k", pa.array(label[changed])).append_column("_new", pa.array(new[changed]))
            for row in moves.group_by(["_k", "_new"]).aggregate([(n, "sum") for n in names]).to_pylist():
                _correct(sums, {k.removesuffix("_sum"): v for k, v in row.items()}, names)
            label = new
            result = _moved(result, {c: row for (c,), row in sums.items() if row["_n"]}, features)
        return result, before


class _BoundedRounds:
    """Cluster sums of Lloyd's rounds, from the points that may have changed cluster only.

    A full round keeps with each point its nearest centre and the gap to the second nearest.  While no centre
    has moved by more than half that gap, the point stays where it is.  So later rounds measure only points
    with smaller gaps, and correct the full round's sums by those that changed.  The points lie in order of
    their gaps, and whole blocks of them are skipped unread.

    A full round also tells how many steps like its last one each point's cluster outlasts at least.  Where few
    points change within several steps, one task does all rounds up to there (:meth:`ahead`), and the next
    round in Spark is a full one.  Others are full ones if they are the first, second, fourth, eighth and so on.
    """

    def __init__(self, pts: DataFrame, features: Sequence[str], run: str | None):
        self.pts, self.features, self.run = pts, list(features), run
        self.keys = [run] if run else []
        self.names = ["_n", *[f"_s{i}" for i in range(len(self.features))]]
        self.kept: DataFrame | None = None
        self.round = 0
        self.last: dict[int, Centres] = {}

    def _measured(self, pts: DataFrame, centres: Mapping[int, Centres], changed: bool) -> DataFrame:
        """Points with their nearest centre: all with ``_k``, ``_gap``, ``_steps`` and their place in ``STEPS``, or those that ``changed`` from ``_k`` to ``_new``."""
        width = max(len(cs) for cs in centres.values())
        table, ids = map(np.stack, zip(*[_table(centres[run], width) for run in sorted(centres)]))
        steps = None if changed else np.stack([np.pad(self.steps[run], (0, width - len(self.steps[run])), constant_values=1) for run in sorted(centres)])
        own = [*self.keys, *self.features, "_w"]
        if self.run:
            pts = pts.where(F.col(self.run).isin(*centres))
        pts = pts.select(*map(quote_name, own), *["_k"] * changed)
        added = [StructField("_new", IntegerType())] if changed else [
            StructField("_k", IntegerType()), StructField("_gap", DoubleType()),
            StructField("_steps", DoubleType()), StructField("_within", IntegerType())]
        return pts.mapInArrow(_labeller(self.features, self.run, sorted(centres), table, ids, changed, steps), StructType([*pts.schema, *added]))

    def _sums(self, rows: DataFrame, *by: str) -> list:
        return rows.groupBy(*self.keys, *by).agg(*_exact_sums(self.features, "_w")).collect()

    def _full(self, centres: Mapping[int, Centres]) -> dict:
        kept = self._measured(self.pts, centres, changed=False).sortWithinPartitions(*self.keys, "_gap")
        kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
        sums = {(r[self.run] if self.run else 0, r["_k"]): r.asDict() for r in self._sums(kept, "_k")}
        self.close()
        self.kept, self.sums, self.then = kept, sums, dict(centres)
        near = {run: np.zeros(len(STEPS) + 1, np.int64) for run in centres}
        for row in kept.groupBy(*self.keys, "_within").count().collect():
            near[row[self.run] if self.run else 0][row["_within"]:] += row["count"]
        # For how many steps the points that one task can take are all that may change.
        self.lasts = {run: max((n for n, count in zip(STEPS, ns) if count <= min(BORDER_POINTS, ns[-1] // BORDER_SHARE)), default=0.0)
                      for run, ns in near.items()}
        return sums

    def sums_of(self, centres: Mapping[int, Centres]) -> dict:
        """``(run, cluster)`` to the weight and coordinate sums of the points nearest to it."""
        self.round += 1
        steps = {r: _moves(cs, self.last[r]) if r in self.last else np.ones(len(cs)) for r, cs in centres.items()}
        full = self.round & (self.round - 1) == 0 or any(
            ENOUGH_STEPS * s.max() <= self.lasts[r] * self.steps[r].max() for r, s in steps.items())
        self.last = dict(centres)
        if full:
            # A centre that rests may move again, so each counts with some part of the longest step.
            self.steps = {r: np.maximum(s, s.max() / 4) if s.any() else np.ones(len(s)) for r, s in steps.items()}
            return self._full(centres)
        reach = {r: _reach(_drift(cs, self.then[r])) for r, cs in centres.items()}
        open_ = self.kept.where(F.col("_gap") <= max(reach.values()))
        sums = {key: dict(row) for key, row in self.sums.items()}
        for row in self._sums(self._measured(open_, centres, changed=True), "_k", "_new"):
            _correct(sums, row, self.names, row[self.run] if self.run else 0)
        return {key: row for key, row in sums.items() if row["_n"]}

    def ahead(self, results: Mapping[int, KMeansResult], max_rounds: int) -> dict[int, KMeansResult]:
        """The results of some runs after further rounds, as many as the points near borders allow; one task for a run."""
        if self.last != self.then:  # the points were last measured from other centres
            return {}
        borders = {r: _Border(self.then[r], self.steps[r], self.lasts[r], {c: row for (own, c), row in self.sums.items() if own == r})
                   for r, x in results.items() if not x.converged and (2 * _moves(x.centres, self.then[r]) <= self.lasts[r] * self.steps[r]).all()}
        if not borders:
            return {}
        features, started = self.features, {r: results[r] for r in borders}

        def rounds(key: tuple[pa.Scalar], points: pa.Table) -> pa.Table:
            run = key[0].as_py()
            result, before = borders[run].rounds(points, features, started[run], max_rounds)
            return pa.table({"run": pa.array([run], pa.int32()), "rounds": pa.array([result.rounds], pa.int32()), "converged": [result.converged],
                             "counts": [[result.counts[c] for c, _ in result.centres]],
                             "centres": [[list(xs) for _, xs in result.centres]], "before": [[list(xs) for _, xs in before]]})

        run = F.col(self.run).cast("int") if self.run else F.lit(0)
        lasts = F.element_at(F.create_map(*[F.lit(v) for r, b in borders.items() for v in (r, b.lasts)]), F.col("_run"))
        exact = [(F.col("_w") * F.col(f)).cast("decimal(38,18)").alias(f"_s{i}") for i, f in enumerate(features)]
        points = self.kept.select(run.alias("_run"), *features, "_k", "_steps", F.col("_w").alias("_n"), *exact).where(F.col("_steps") <= lasts)
        schema = "run int, rounds int, converged boolean, counts array<bigint>, centres array<array<double>>, before array<array<double>>"
        done = {}
        for row in points.groupBy("_run").applyInArrow(rounds, schema).collect():
            ids = [c for c, _ in self.then[row.run]]
            done[row.run] = KMeansResult([(c, tuple(xs)) for c, xs in zip(ids, row.centres)], dict(zip(ids, row.counts)), row.rounds, row.converged)
            self.last[row.run] = [(c, tuple(xs)) for c, xs in zip(ids, row.before)]
        return done

    def close(self) -> None:
        if self.kept is not None:
            self.kept.unpersist()


# A block of points of one run: the run, coordinates, weights, exact weighted coordinates, nearest centres, and how far the
# centres may move before each point is measured again.
_Block = tuple[int, list[np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _block(run: int, points: pa.Table) -> _Block:
    """A block of ``points``, whose columns are coordinates, weight and exact weighted coordinates."""
    points = points.combine_chunks()
    n = (points.num_columns - 1) // 2
    *xs, weights = [c.to_numpy() for c in points.columns[:n + 1]]
    # A decimal is a 128-bit number; as four words of 32 bits, many of them can be added without overflow.
    exact = [c.chunk(0) for c in points.columns[n + 1:]]
    words = np.stack([np.frombuffer(c.buffers()[1], np.uint32).reshape(-1, 4)[c.offset:c.offset + len(c)] for c in exact])
    return run, xs, weights, words, np.full(len(weights), -1, np.int32), np.full(len(weights), -np.inf)


def _add_rows(sums: dict[int, list[int]], weights: np.ndarray, words: np.ndarray, clusters: np.ndarray, sign: int) -> None:
    """Add the weights and exact coordinates of some points to the sums of their ``clusters``; -1 is none."""
    order = np.argsort(clusters, kind="stable")[np.count_nonzero(clusters < 0):]
    if not len(order):
        return
    clusters, weights, words = clusters[order], weights[order], words[:, order]
    first = np.flatnonzero(np.diff(clusters, prepend=-1))
    low = np.add.reduceat(words[:, :, :3], first, axis=1, dtype=np.int64).tolist()
    high = np.add.reduceat(words[:, :, 3].view(np.int32), first, axis=1, dtype=np.int64).tolist()
    for j, (c, weight) in enumerate(zip(clusters[first].tolist(), np.add.reduceat(weights, first).tolist())):
        total = sums.setdefault(c, [0] * (1 + len(high)))
        total[0] += sign * weight
        for i, rows in enumerate(low):
            total[i + 1] += sign * (rows[j][0] + (rows[j][1] << 32) + (rows[j][2] << 64) + (high[i][j] << 96))


def _measure(block: _Block, table: np.ndarray, drift: float) -> tuple[dict[int, list[int]], _Block]:
    """What the clusters' sums gain by points that change cluster once the centres have moved by ``drift`` to ``table``.

    Also gives the block with its new labels, for later drifts from here.
    """
    run, xs, weights, words, label, holds = block
    sums: dict[int, list[int]] = {}
    open_ = np.flatnonzero(holds <= drift)
    new, left = label.copy(), holds - drift
    for i in range(0, len(open_), MEASURED):
        rows = open_[i:i + MEASURED]
        at, first, second = _nearest([x[rows] for x in xs], table)
        at[np.isinf(first)] = -1
        alone = np.isinf(second)
        first, second = np.sqrt(np.where(alone, 0, first)), np.sqrt(np.where(alone, 0, second))
        left[rows] = np.where(alone, np.inf, (second - first - SLACK * (1 + first + second)) / 2)
        new[rows] = at
        changed = at != label[rows]
        rows, at = rows[changed], at[changed]
        _add_rows(sums, weights[rows], words[:, rows], label[rows], -1)
        _add_rows(sums, weights[rows], words[:, rows], at, 1)
    return sums, (run, xs, weights, words, new, left)


def _blocks(n_features: int):
    """Packs Arrow batches of points, sorted by run, into blocks."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(run, parts):
            block = _block(run, pa.Table.from_batches(parts))
            return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block, protocol=5)], pa.binary())], ["block"])

        run, parts, n = None, [], 0
        for batch in batches:
            runs, batch = batch.column(0).to_numpy(), batch.select(batch.schema.names[1:])
            edges = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), len(runs)]
            for a, b in zip(edges, edges[1:]):
                if parts and (runs[a] != run or n >= BLOCK):
                    yield packed(run, parts)
                    parts, n = [], 0
                if b > a:
                    run, n = int(runs[a]), n + b - a
                    parts.append(batch.slice(a, b - a))
        if parts:
            yield packed(run, parts)

    return pack


class _BlockRounds:
    """Lloyd's rounds over cached blocks of points; a round is one short job.

    Now and then a round measures all points and keeps their labels.  The rounds after it measure only points that
    the centres have since come near enough to, and correct that round's sums by those that changed cluster.
    """

    def __init__(self, pts: DataFrame, features: Sequence[str], run: str | None, tasks: int):
        exact = [(F.col("_w") * F.col(quote_name(f))).cast("decimal(38,18)") for f in features]
        rows = pts.select((F.col(run).cast("int") if run else F.lit(0)).alias("_run"), *map(quote_name, features), F.col("_w").cast("long"),
                          *[F.coalesce(s, F.lit(0).cast("decimal(38,18)")).alias(f"_s{i}") for i, s in enumerate(exact)])
        packed = rows.repartition(tasks).sortWithinPartitions("_run").mapInArrow(_blocks(len(features)), "block binary")
        self.blocks = packed.rdd.map(lambda row: pickle.loads(row.block)).persist(StorageLevel.MEMORY_AND_DISK)
        self.kept: RDD | None = None
        self.totals: dict[tuple[int, int], list[int]] = {}
        self.drift: dict[int, float] = {}
        self.last: dict[int, Centres] = {}
        self.round = 0

    def sums_of(self, centres: Mapping[int, Centres]) -> dict[int, dict[int, dict]]:
        """By run and cluster, the weight and coordinate sums of the points nearest to each centre."""
        self.round += 1
        tables = {r: _table(cs, len(cs))[0] for r, cs in centres.items()}
        if self.round & (self.round - 1) == 0 or self.round % KEEP == 0:
            kept = self.blocks.filter(lambda block: block[0] in tables).map(
                lambda block: (block[0], *_measure(block, tables[block[0]], 0.0))).persist(StorageLevel.MEMORY_AND_DISK)
            gains = kept.map(lambda x: x[:2]).collect()
            if self.kept:
                self.kept.unpersist()
            self.kept, self.totals, self.drift = kept, {}, dict.fromkeys(centres, 0.0)
            totals = self.totals
        else:
            drift = {r: self.drift[r] + float(_moves(cs, self.last[r]).max()) * (1 + SLACK) for r, cs in centres.items()}
            gains = self.kept.filter(lambda x: x[0] in tables).map(
                lambda x: (x[0], _measure(x[2], tables[x[0]], drift[x[0]])[0])).collect()
            self.drift, totals = drift, dict(self.totals)
        self.last = dict(centres)
        for r, sums in gains:
            for place, gain in sums.items():
                totals[r, place] = [a + b for a, b in zip(totals.get((r, place), [0] * len(gain)), gain)]
        found: dict[int, dict[int, dict]] = {r: {} for r in centres}
        with localcontext(prec=80):
            for (r, place), (n, *exact) in totals.items():
                if n and r in centres:
                    found[r][centres[r][place][0]] = {"_n": n, **{f"_s{i}": Decimal(s).scaleb(-18) for i, s in enumerate(exact)}}
        return found

    def close(self) -> None:
        self.blocks.unpersist()
        if self.kept:
            self.kept.unpersist()


def _refined(pts: DataFrame, features: Sequence[str], start: Mapping[int, Centres], max_rounds: int,
             run: str | None = None) -> dict[int, KMeansResult]:
    """Each run's centres after its last round; ``pts`` are weighted by ``_w``."""
    results = {r: KMeansResult(centres=list(cs), counts={}, rounds=0, converged=False) for r, cs in start.items()}
    n_centres = max((len(cs) for cs in start.values()), default=0)
    pts = pts.persist(StorageLevel.MEMORY_AND_DISK)
    work = pts.count() * max(1, n_centres)
    tasks = max(1, min(work // LEAST_DISTANCES, pts.sparkSession.sparkContext.defaultParallelism), work // MOST_DISTANCES)
    rounds = _BlockRounds(pts, features, run, tasks)
    try:
        while moving := {r: x for r, x in results.items() if x.centres and x.rounds < max_rounds and not x.converged}:
            sums = rounds.sums_of({r: x.centres for r, x in moving.items()})
            results |= {r: _moved(x, sums[r], features) for r, x in moving.items()}
        return results
    finally:
        rounds.close()
        pts.unpersist()


def lloyd_kmeans_in_runs(points: DataFrame, features: Sequence[str], start: Mapping[int, Centres], max_rounds: int,
                         run: str = "run") -> dict[int, Centres]:
    """Refine several sets of centres side by side, each on the points of its own ``run``.

    Gives each run the centres that :func:`lloyd_kmeans` gives it alone.  One Spark job does a round of
    all runs, so many runs take about as many jobs as the longest; a settled run leaves the rounds.
    """
    results = _refined(weighted_points(points, features, keys=[run]), features, start, max_rounds, run)
    return {r: x.centres for r, x in results.items()}


def lloyd_kmeans(points: DataFrame, features: Sequence[str], start: Centres, max_rounds: int,
                 weight: str | None = None) -> KMeansResult:
    """Refine ``start`` by repeated nearest-centre assignment and averaging.

    Each round assigns every point to its nearest centre (ties to the lower id) and moves each
    centre to the mean of its points; a centre without points stays.  The loop stops after the
    first round that changes no assignment, or after ``max_rounds`` rounds; the returned centres
    and counts belong to the last assignment.  Repeated points weigh as often as they occur.

    Sums are exact decimals, so a centre is the same number whatever the partitioning or the
    order of rows.  Then "no assignment changed" is the same event as "no centre moved": equal
    assignments give equal means, and equal centres give equal assignments in the next round
    (whose means are the same centres).  The loop therefore stops on the first repeated set of
    centres and returns exactly the centres and counts the assignment rule settles on.

    Each round is a short job over cached blocks of points (see :class:`_BlockRounds`), which measures those that
    may have changed cluster and returns sums per cluster; the centres travel with the tasks.
    """
    if weight is None:
        pts = weighted_points(points, features)
        weight = "_w"
    else:
        pts = points
    pts = pts.select(*[F.col(f).cast("double").alias(f) for f in features], F.col(weight).alias("_w"))
    cur = sorted((int(c), tuple(None if v is None else float(v) for v in vals)) for c, vals in start)
    return _refined(pts, features, {0: cur}, max_rounds)[0]


def mllib_kmeans(points: DataFrame, features: Sequence[str], k: int, max_iter: int,
                 seed: int | None = None, polish_rounds: int = 0) -> KMeansResult:
    """k-means with Spark MLlib's own k-means|| initialisation, on weighted distinct points.

    With ``polish_rounds > 0`` the fitted centres are refined by :func:`lloyd_kmeans` until the
    assignment settles, so each used centre is exactly the mean of its points, and the counts
    are weighted point counts.  Without it the centres are MLlib's and the counts are MLlib's
    cluster sizes over distinct points.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    pts = weighted_points(points, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        vec = VectorAssembler(inputCols=list(features), outputCol="_features").transform(pts)
        km = KMeans(k=k, maxIter=max_iter, featuresCol="_features", weightCol="_w",
                    predictionCol="_pred")
        if seed is not None:
            km = km.setSeed(seed)
        model = km.fit(vec)
        centres = [(i, tuple(float(v) for v in c)) for i, c in enumerate(model.clusterCenters())]
        if polish_rounds > 0:
            return lloyd_kmeans(pts, features, centres, polish_rounds, weight="_w")
        summary_counts = model.summary.clusterSizes
        return KMeansResult(centres=centres, counts={i: int(n) for i, n in enumerate(summary_counts)},
                            rounds=int(model.summary.numIter), converged=True)
    finally:
        pts.unpersist()


def centres_with_counts(spark: SparkSession, result: KMeansResult, features: Sequence[str],
                        count_col: str | None = "n_rows") -> DataFrame:
    rows = []
    for cid, vals in result.centres:
        row = (cid, *vals)
        if count_col:
            row = row + (int(result.counts.get(cid, 0)),)
        rows.append(row)
    schema = ", ".join(["cluster int"] + [f"`{f}` double" for f in features]
                       + ([f"{count_col} bigint"] if count_col else []))
    return spark.createDataFrame(rows, schema)
