"""Peer matching and peer-outcome forecasts on a clustered panel.

A current row (entity c, age a, cluster k) matches every panel row of cluster k whose age lies in
the band of ``a`` (see :class:`cohortcast.spec.AgeBand`); the matched peer's outcomes are its
panel rows at age ``a + 1``, in any cluster.

The match predicate reads only the current row's cluster and age, so all current rows of one
``(cluster, age)`` cohort share their peers.  The forecast operators therefore work per cohort
on pre-aggregated peers: a panel row joins at most ``2 * width + 1`` cohorts and no edge list is
built.  The band join itself is an equi-join on ``(cluster, peer_age)`` after exploding each
cohort into its admissible peer ages.  Only the operators whose output *is* the edge list
(``match_edges``, ``peer_history``, ``peer_next_age``, ``entity_peer_sets``) list pairs, and they do so in
their last step: what is shuffled before it grows with the panel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast.spec import AgeBand


#: Tasks that the rows of one cohort are spread over when they are paired with its current rows.
PARTS = 32


@dataclass(frozen=True)
class PanelColumns:
    entity: str = "player_id"
    period: str = "year_id"
    age: str = "age"
    cluster: str = "cluster"


def band_ages(age: Column, band: AgeBand) -> Column:
    """The admissible peer ages of a current age, as an array."""
    w = F.when((age < band.young_below) | (age > band.old_above), F.lit(band.width)).otherwise(F.lit(0))
    return F.sequence(age - w, age + w)


def current_rows(panel: DataFrame, cols: PanelColumns, current_period: int) -> DataFrame:
    """Id, age and cluster of every panel row in the current period (repeats kept)."""
    return panel.filter(F.col(cols.period) == current_period).select(cols.entity, cols.age, cols.cluster)


def cohorts(panel: DataFrame, cols: PanelColumns, current_period: int) -> DataFrame:
    """Distinct ``(cluster, age)`` cohorts of the current period with their row counts."""
    return (
        current_rows(panel, cols, current_period)
        .groupBy(F.col(cols.cluster).alias("cluster"), F.col(cols.age).alias("age"))
        .agg(F.count(F.lit(1)).alias("n_current"))
    )


def _cohort_peer_ages(cohort_df: DataFrame, band: AgeBand) -> DataFrame:
    return cohort_df.select("cluster", "age", F.explode(band_ages(F.col("age"), band)).alias("peer_age"))


def cohort_peers(panel: DataFrame, cols: PanelColumns, current_period: int, band: AgeBand) -> DataFrame:
    """``(cluster, age, peer_id, m)``: each cohort's matched peers, ``m`` = matched rows.

    The panel side is aggregated to one row per (cluster, age, entity) before the join.
    """
    matched = panel.groupBy(
        F.col(cols.cluster).alias("cluster"),
        F.col(cols.age).alias("peer_age"),
        F.col(cols.entity).alias("peer_id"),
    ).agg(F.count(F.lit(1)).alias("m"))
    peer_ages = _cohort_peer_ages(cohorts(panel, cols, current_period).select("cluster", "age"), band)
    return (
        peer_ages.join(matched, ["cluster", "peer_age"], "inner")
        .groupBy("cluster", "age", "peer_id")
        .agg(F.sum("m").alias("m"))
    )


def cohort_edge_counts(cp: DataFrame) -> DataFrame:
    """``(cluster, age, n_edges, n_peers)`` per cohort from :func:`cohort_peers` rows."""
    return cp.groupBy("cluster", "age").agg(F.sum("m").alias("n_edges"), F.count(F.lit(1)).alias("n_peers"))


def cohort_outcomes(panel: DataFrame, cols: PanelColumns, current_period: int, band: AgeBand,
                    stats: Sequence[str], cp: DataFrame | None = None) -> DataFrame:
    """Per cohort: outcome count and outcome sums over all (match, outcome) pairs.

    Columns: ``cluster, age, n_obs, sum_<stat>...``.  Matched rows are counted with their
    multiplicity, so a peer matched at two ages weighs twice.  ``cp`` reuses already computed
    :func:`cohort_peers` rows.
    """
    outcomes = panel.groupBy(
        F.col(cols.entity).alias("peer_id"), F.col(cols.age).alias("out_age")
    ).agg(
        F.count(F.lit(1)).alias("n_o"),
        *[F.sum(F.col(s).cast("double")).alias(f"o_{s}") for s in stats],
    )
    if cp is None:
        cp = cohort_peers(panel, cols, current_period, band)
    peers = cp.withColumn("out_age", F.col("age") + 1)
    joined = peers.join(outcomes, ["peer_id", "out_age"], "inner")
    return joined.groupBy("cluster", "age").agg(
        F.sum(F.col("m") * F.col("n_o")).alias("n_obs"),
        *[F.sum(F.col("m") * F.col(f"o_{s}")).alias(f"sum_{s}") for s in stats],
    )


def cohort_forecast(panel: DataFrame, cols: PanelColumns, current_period: int, band: AgeBand,
                    stats: Sequence[str]) -> DataFrame:
    """One row per cohort with outcomes: ``cluster, age, n_current, n_obs`` and the stat means."""
    out = cohort_outcomes(panel, cols, current_period, band, stats)
    return (
        cohorts(panel, cols, current_period)
        .join(out, ["cluster", "age"], "inner")
        .select(
            "cluster", "age", "n_current", "n_obs",
            *[(F.col(f"sum_{s}") / F.col("n_obs")).alias(s) for s in stats],
        )
    )


def peer_mean_forecast(panel: DataFrame, cols: PanelColumns, current_period: int, band: AgeBand,
                       stats: Sequence[str], entity_alias: str | None = None,
                       include_self: bool = True) -> DataFrame:
    """One row per current entity with outcomes: the mean of each stat over its pairs, ``n_obs``.

    A player's several current rows pool: their cohorts' sums and counts add up.  With
    ``include_self=False`` the pairs whose peer is the entity itself are left out: each current
    row's cohort totals lose the entity's own matched rows times its own outcomes.
    """
    cp = cohort_peers(panel, cols, current_period, band)
    out = cohort_outcomes(panel, cols, current_period, band, stats, cp=cp)
    cur = current_rows(panel, cols, current_period).select(
        F.col(cols.entity).alias("_e"), F.col(cols.age).alias("age"), F.col(cols.cluster).alias("cluster")
    )
    per_row = cur.join(out, ["cluster", "age"], "inner").select(
        "_e", "n_obs", *[f"sum_{s}" for s in stats])
    if not include_self:
        own_out = panel.groupBy(F.col(cols.entity).alias("_e"), F.col(cols.age).alias("out_age")).agg(
            F.count(F.lit(1)).alias("n_o"), *[F.sum(F.col(s).cast("double")).alias(f"o_{s}") for s in stats])
        own = (cur.join(cp.withColumnRenamed("peer_id", "_e"), ["cluster", "age", "_e"], "inner")
               .withColumn("out_age", F.col("age") + 1)
               .join(own_out, ["_e", "out_age"], "inner")
               .select("_e", (-F.col("m") * F.col("n_o")).alias("n_obs"),
                       *[(-F.col("m") * F.col(f"o_{s}")).alias(f"sum_{s}") for s in stats]))
        per_row = per_row.unionByName(own)
    pooled = per_row.groupBy("_e").agg(
        F.sum("n_obs").alias("n_obs"), *[F.sum(f"sum_{s}").alias(f"sum_{s}") for s in stats]
    ).filter(F.col("n_obs") > 0)
    return pooled.select(
        F.col("_e").alias(entity_alias or cols.entity),
        *[(F.col(f"sum_{s}") / F.col("n_obs")).alias(s) for s in stats],
        F.col("n_obs").cast("bigint").alias("n_obs"),
    )


def profile_peers(panel: DataFrame, cols: PanelColumns, current_period: int, band: AgeBand) -> tuple[DataFrame, DataFrame]:
    """Current entities by profile, and the peers of each profile.

    An entity's profile is the list of its current rows' cohorts.  Entities of equal profile have the same
    peers, and there are few profiles however many entities.  Returns ``(entity, profile)`` and
    ``(profile, age, peer_id, m)``, with the latest current age and the matched rows ``m``.
    """
    rows = current_rows(panel, cols, current_period)
    cohort = F.struct(F.col(cols.cluster).alias("cluster"), F.col(cols.age).alias("age"))
    entities = rows.groupBy(cols.entity).agg(F.sort_array(F.collect_list(cohort)).alias("profile"))
    each = entities.select("profile").distinct().select("profile", F.array_max("profile.age").alias("_age"), F.inline("profile"))
    peers = each.join(cohort_peers(panel, cols, current_period, band), ["cluster", "age"])
    return entities, peers.groupBy("profile", F.col("_age").alias("age"), "peer_id").agg(F.sum("m").alias("m"))


def factored_matches(panel: DataFrame, cols: PanelColumns, current_period: int, band: AgeBand) -> tuple[DataFrame, DataFrame]:
    """The match edges as two tables that grow with the panel, not with its square.

    Returns the current rows ``(current_player_id, current_age, cluster)`` and the panel rows that each
    cohort matches ``(cluster, current_age, peer_id, peer_age)``, repeats kept.  Joined on cluster and
    current_age they are the rows of :func:`match_edges`.  A panel row stands in the cohorts of at most
    ``2 * width + 1`` ages.
    """
    current = current_rows(panel, cols, current_period).select(
        F.col(cols.entity).alias("current_player_id"), F.col(cols.age).alias("current_age"), F.col(cols.cluster).alias("cluster"))
    ages = _cohort_peer_ages(cohorts(panel, cols, current_period), band).withColumnRenamed("age", "current_age")
    rows = panel.select(F.col(cols.cluster).alias("cluster"), F.col(cols.age).alias("peer_age"), F.col(cols.entity).alias("peer_id"))
    return current, ages.join(rows, ["cluster", "peer_age"]).select("cluster", "current_age", "peer_id", "peer_age")


def pair_up(rows: DataFrame, current: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each of ``rows`` with every row of ``current`` of equal ``keys``.

    The result can be very much larger than its inputs, so it should be written as it comes, without another
    shuffle.  The pairs of a row follow each other, always in the same order of current rows: the files then
    repeat few values and take little space.  ``rows`` of one key are spread over several tasks.
    """
    spread = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS)).cast("int"))
    copies = current.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return spread.join(copies, [*keys, "_part"]).drop("_part")


def match_edges(panel: DataFrame, cols: PanelColumns, current_period: int, band: AgeBand) -> DataFrame:
    """The edge bag: one row per (current row, matching panel row) pair.

    Columns: ``current_player_id, current_age, peer_id, peer_age, peer_cluster``.  The output is
    quadratic in cohort size by definition; it is built only when the edges themselves are the
    result.
    """
    current, matched = factored_matches(panel, cols, current_period, band)
    return pair_up(matched, current, ["cluster", "current_age"]).select(
        "current_player_id", "current_age", "peer_id", "peer_age", F.col("cluster").alias("peer_cluster"))


def _with_outcomes(edges: DataFrame | tuple[DataFrame, DataFrame], panel: DataFrame, cols: PanelColumns,
                   stats: Sequence[str], on: Column, columns: Sequence[str]) -> DataFrame:
    """The edges joined to their peers' panel rows (``_p``, ``age``) where ``on`` holds.

    Edges given as the two tables of :func:`factored_matches` are joined before they are paired with the current rows.
    """
    hist = panel.select(
        F.col(cols.entity).alias("_p"), F.col(cols.age).alias("age"), F.col(cols.period).alias(cols.period),
        F.col(cols.cluster).alias("cluster"), *[F.col(s).cast("double").alias(s) for s in stats],
    )
    if isinstance(edges, DataFrame):
        return edges.join(hist, on, "inner").select(*columns)
    current, matched = (df.withColumnRenamed("cluster", "_k") for df in edges)
    kept = [c for c in columns if c != "current_player_id"]
    return pair_up(matched.join(hist, on, "inner").select("_k", *kept), current, ["_k", "current_age"]).select(*columns)


def peer_history(edges: DataFrame | tuple[DataFrame, DataFrame], panel: DataFrame, cols: PanelColumns,
                 stats: Sequence[str]) -> DataFrame:
    """Every panel row of each edge's peer, in any cluster and at any age.

    ``edges`` come from :func:`match_edges` or, for large panels, from :func:`factored_matches`.
    """
    return _with_outcomes(edges, panel, cols, stats, F.col("peer_id") == F.col("_p"), [
        "current_player_id", "current_age", "peer_id", "peer_age", "age", cols.period, "cluster", *stats])


def peer_next_age(edges: DataFrame | tuple[DataFrame, DataFrame], panel: DataFrame, cols: PanelColumns,
                  stats: Sequence[str]) -> DataFrame:
    """Each edge's peer rows at the *current* entity's age + 1, as a join key; ``edges`` as in :func:`peer_history`."""
    cond = (F.col("peer_id") == F.col("_p")) & (F.col("age") == F.col("current_age") + 1)
    return _with_outcomes(edges, panel, cols, stats, cond, [
        "current_player_id", "current_age", "peer_id", "peer_age", cols.period, "cluster", *stats])


def entity_peer_sets(panel: DataFrame, cols: PanelColumns, current_period: int, band: AgeBand,
                     about: DataFrame | None = None) -> DataFrame:
    """Distinct ``(current_player_id, peer_id)`` pairs, each current entity paired with itself.

    With ``about``, a table of rows by ``peer_id``, each pair comes with every row about its peer.

    The peers of each profile are distinct, and an entity has one profile.  So the pairs come out of one join
    and need no ``distinct`` of their own.
    """
    entities, matched = profile_peers(panel, cols, current_period, band)
    entities = entities.withColumnRenamed(cols.entity, "current_player_id")
    matched = matched.select("profile", "peer_id")
    if about is not None:
        matched = matched.join(about, "peer_id")
    return pair_up(matched, entities, ["profile"]).select("current_player_id", *matched.drop("profile").columns)


def match_counts(panel: DataFrame, cols: PanelColumns, current_period: int, band: AgeBand) -> DataFrame:
    """Per current entity: edges, distinct peers and outcome rows, without listing edges.

    Edge and outcome counts add up per cohort.  Distinct peers need a union of peer sets only
    for entities whose current rows fall in more than one cohort; all others take their
    cohort's count.
    """
    cur = current_rows(panel, cols, current_period).select(
        F.col(cols.entity).alias("player_id"), F.col(cols.age).alias("age"), F.col(cols.cluster).alias("cluster")
    )
    cp = cohort_peers(panel, cols, current_period, band)
    counts = cohort_edge_counts(cp)
    outs = cohort_outcomes(panel, cols, current_period, band, [], cp=cp).select("cluster", "age", "n_obs")
    per_row = cur.join(counts, ["cluster", "age"], "left").join(outs, ["cluster", "age"], "left")
    summed = per_row.groupBy("player_id").agg(
        F.sum("n_edges").alias("n_edges"),
        F.coalesce(F.sum("n_obs"), F.lit(0)).alias("n_outcomes"),
        F.count_distinct("cluster", "age").alias("_n_cohorts"),
        F.max("n_peers").alias("_single_peers"),
    )
    multi = summed.filter(F.col("_n_cohorts") > 1).select("player_id")
    cp = cp.select("cluster", "age", "peer_id")
    multi_rows = cur.join(multi, "player_id", "left_semi").select("player_id", "cluster", "age").distinct()
    union_peers = (
        multi_rows.join(cp, ["cluster", "age"], "inner")
        .groupBy("player_id")
        .agg(F.count_distinct("peer_id").alias("_union_peers"))
    )
    return summed.join(union_peers, "player_id", "left").select(
        "player_id",
        F.col("n_edges").cast("bigint").alias("n_edges"),
        F.coalesce(F.col("_union_peers"), F.col("_single_peers")).cast("bigint").alias("n_peers"),
        F.col("n_outcomes").cast("bigint").alias("n_outcomes"),
    )
