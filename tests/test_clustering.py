"""k-means: nearest-centre rule, Lloyd refinement against a brute-force version, MLlib laws."""

from __future__ import annotations

from decimal import Decimal

import numpy as np

from cohortcast.operators import clustering


def brute_lloyd(points, start, max_rounds):
    """Plain NumPy Lloyd: ties to the lower id, empty clusters keep their centre."""
    X = np.asarray(points, dtype=float)
    ids = [c for c, _ in start]
    C = np.array([v for _, v in start], dtype=float)
    prev = None
    for _ in range(max_rounds):
        d = ((X[:, None, :] - C[None, :, :]) ** 2).sum(-1)
        a = d.argmin(axis=1)
        newC = C.copy()
        for j in range(len(ids)):
            if (a == j).any():
                newC[j] = X[a == j].mean(axis=0)
        C = newC
        if prev is not None and (a == prev).all():
            break
        prev = a
    return {ids[j]: tuple(C[j]) for j in range(len(ids))}, {ids[j]: int((a == j).sum()) for j in range(len(ids))}


def test_nearest_ties_to_lower_id(spark):
    df = spark.createDataFrame([(1.0, 0.0), (2.0, 0.0)], "x double, y double")
    out = clustering.assign_clusters(df, ["x", "y"], [(0, (0.0, 0.0)), (1, (2.0, 0.0))]).collect()
    assert [r.cluster for r in out] == [0, 1]


def test_centre_with_missing_coordinate_is_never_nearest(spark):
    df = spark.createDataFrame([(5.0, 5.0)], "x double, y double")
    out = clustering.assign_clusters(df, ["x", "y"], [(0, (None, 5.0)), (1, (100.0, 100.0))]).collect()
    assert out[0].cluster == 1


def test_lloyd_matches_brute_force_and_partitioning(spark):
    rng = np.random.default_rng(3)
    pts = np.vstack([rng.integers(0, 40, size=(300, 2)), rng.integers(60, 120, size=(300, 2))]).astype(float)
    pts = np.vstack([pts, pts[:50]])  # repeated points weigh twice
    start = [(0, (10.0, 10.0)), (1, (20.0, 90.0)), (2, (90.0, 90.0)), (3, (500.0, 500.0))]
    want_c, want_n = brute_lloyd(pts.tolist(), start, 100)
    for parts in (1, 7):
        df = spark.createDataFrame([tuple(p) for p in pts.tolist()], "x double, y double").repartition(parts)
        res = clustering.lloyd_kmeans(df, ["x", "y"], start, 100)
        assert res.converged
        assert res.counts == want_n
        for cid, c in res.centres:
            assert np.allclose(c, want_c[cid], rtol=1e-12, atol=1e-12)
    assert sum(want_n.values()) == len(pts)


def test_mllib_fit_laws(spark):
    rng = np.random.default_rng(5)
    pts = rng.integers(0, 100, size=(400, 2)).astype(float)
    df = spark.createDataFrame([tuple(p) for p in pts.tolist()], "x double, y double")
    res = clustering.mllib_kmeans(df, ["x", "y"], 5, 100, seed=1, polish_rounds=100)
    C = np.array([c for _, c in res.centres])
    a = ((pts[:, None, :] - C[None]) ** 2).sum(-1).argmin(axis=1)
    for j in range(len(C)):
        if (a == j).any():
            assert np.allclose(C[j], pts[a == j].mean(axis=0), rtol=1e-9)
    assert len({tuple(c) for c in C.tolist()}) == len(C)


def test_later_rounds_measure_few_points(spark):
    rng = np.random.default_rng(8)
    # Some points lie between the clusters and keep changing sides.
    pts = np.vstack([rng.normal(c, 6, size=(400, 2)) for c in (0, 60, 120)] + [rng.uniform(0, 120, size=(80, 2))])
    frame = spark.createDataFrame([(*p, 1) for p in pts.tolist()], "x double, y double, _w long").cache()
    rounds = clustering._BoundedRounds(frame, ["x", "y"], None)
    centres = [(0, (10.0, 5.0)), (1, (20.0, 70.0)), (2, (100.0, 90.0))]
    measured = []
    for _ in range(7):
        if rounds.kept is not None:
            reach = clustering._reach(clustering._drift(centres, rounds.then[0]))
            measured.append(rounds.kept.where(f"_gap <= {reach}").count())
        sums = {c: row for (_, c), row in rounds.sums_of({0: centres}).items()}
        near = ((pts[:, None] - np.array([c for _, c in centres])) ** 2).sum(-1).argmin(1)
        assert {c: int(r["_n"]) for c, r in sums.items()} == {c: int((near == c).sum()) for c in set(near.tolist())}
        centres = [(c, clustering._mean(sums[c], ["x", "y"])) for c, _ in centres]
    rounds.close()
    assert measured[-1] < len(pts) / 4


def test_a_later_round_returns_only_points_that_changed_cluster(spark):
    points = [(0.0, 0.0, 1, 0), (4.0, 0.0, 1, 0), (10.0, 0.0, 2, 1), (5.0, 0.0, 1, 1)]
    frame = spark.createDataFrame(points, "x double, y double, _w long, _k int")
    rounds = clustering._BoundedRounds(frame, ["x", "y"], None)
    # The point at 5 is as far from either centre and goes to the first; a centre without a coordinate gets none.
    centres = {0: [(0, (0.0, 0.0)), (1, (10.0, 0.0)), (2, (4.0, None))]}
    changed = rounds._measured(frame, centres, changed=True).collect()
    assert [(r.x, r._k, r._new) for r in changed] == [(5.0, 1, 0)]


def test_many_rounds_take_few_reads_of_all_points(spark, monkeypatch):
    rng = np.random.default_rng(4)
    pts = rng.uniform(0, 100, size=(3000, 2)).round(1)
    start = [(i, (float(i), float(i % 3))) for i in range(8)]
    reads = []
    sums_of = clustering._BoundedRounds.sums_of
    monkeypatch.setattr(clustering._BoundedRounds, "sums_of", lambda self, centres: reads.append(1) or sums_of(self, centres))
    df = spark.createDataFrame([tuple(p) for p in pts.tolist()], "x double, y double")
    res = clustering.lloyd_kmeans(df, ["x", "y"], start, 1000)
    want_c, want_n = brute_lloyd(pts.tolist(), start, 1000)
    assert res.converged and res.counts == want_n
    assert all(np.allclose(c, want_c[cid], rtol=1e-9) for cid, c in res.centres)
    assert len(reads) < res.rounds * 2 / 3


def test_points_of_a_run_lie_together(spark):
    frame = spark.createDataFrame([(i % 5, float(i), 1) for i in range(200)], "run int, x double, _w long").repartition(3)
    spread = clustering._spread(frame, 20_000, ["run"])
    assert sum(len(part) for part in spread.rdd.glom().collect()) == 200
    for part in spread.rdd.glom().collect():
        runs = [r.run for r in part]
        assert runs == sorted(runs)
    spread.unpersist()


def test_blocks_give_exact_sums_of_all_and_of_later_rounds(spark):
    rng = np.random.default_rng(6)
    pts = np.vstack([rng.normal(c, 9, size=(300, 2)) for c in (-40, 0, 40)]).round(2)
    weights = rng.integers(1, 4, len(pts))
    frame = spark.createDataFrame([(*p, w) for p, w in zip(pts.tolist(), weights.tolist())], "x double, y double, _w long")
    rounds = clustering._BlockRounds(frame, ["x", "y"], None, 3)
    centres = [(3, (-9.0, 5.0)), (4, (0.0, None)), (7, (1.0, 7.0)), (9, (9.0, 9.0))]
    for _ in range(7):
        sums = rounds.sums_of({0: centres})[0]
        near = [min((sum((a - b) ** 2 for a, b in zip(p, xs)), c) for c, xs in centres if None not in xs)[1] for p in pts.tolist()]
        assert set(sums) == set(near)
        for c, row in sums.items():
            own = [i for i, n in enumerate(near) if n == c]
            assert row["_n"] == weights[own].sum()
            for i in (0, 1):
                assert row[f"_s{i}"] == sum(Decimal(str(float(pts[j, i] * weights[j]))) for j in own)
        centres = [(c, clustering._mean(sums[c], ["x", "y"]) if c in sums else xs) for c, xs in centres]
    rounds.close()


def test_refinement_makes_no_query_plan_for_a_round(spark, monkeypatch):
    # Planning a query takes longer than measuring a hundred thousand points.
    rng = np.random.default_rng(4)
    df = spark.createDataFrame([tuple(p) for p in rng.uniform(0, 100, size=(2000, 2)).tolist()], "x double, y double")
    plans = []
    for name in ("collect", "count"):
        plain = getattr(type(df), name)
        monkeypatch.setattr(type(df), name, lambda self, plain=plain: plans.append(1) or plain(self))
    res = clustering.lloyd_kmeans(df, ["x", "y"], [(i, (float(i), float(i % 3))) for i in range(8)], 1000)
    assert res.converged and res.rounds > 20 and len(plans) < 5
