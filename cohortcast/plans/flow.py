"""The shared forecast flow: cluster a panel, publish it, match peers and forecast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.operators import clustering, peers
from cohortcast.session import ensure_checkpoint_dir
from cohortcast.spec import LeaguePreset


def reused(df: DataFrame) -> DataFrame:
    """Compute a frame that a job reads several times once, and cut its lineage.

    The rows go to the shared checkpoint folder (``spark.checkpoint.dir``), so every branch of
    the job reads them instead of re-deriving them from the raw tables, and a lost executor
    does not send the job back to the raw tables either.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` replacing earlier content, and return a DataFrame over the files."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def peer_forecast_flow(
    spark: SparkSession,
    panel: DataFrame,
    cols: peers.PanelColumns,
    preset: LeaguePreset,
    start: clustering.Centres,
    out_dir: str,
    panel_columns: Sequence[str],
    csv_export: bool = False,
    refine: bool = True,
    list_edges: bool = True,
) -> tuple[DataFrame, DataFrame, clustering.KMeansResult]:
    """Refine centres, then publish centres, clustered panel, match edges and forecasts.

    With ``refine=False`` the given centres are used as they are (for centres fitted
    elsewhere).  With ``list_edges=False`` the match edges, the only output that grows with the
    square of the panel, are left out.  The panel is read twice (refinement, labelling); pass it checkpointed
    (:func:`reused`) so the raw tables are read once.

    Outputs are Parquet tables under ``out_dir``; with ``csv_export`` each is also exported as
    a folder of headered CSV part files (``<name>_csv``) for tools that read CSV.  Returns
    ``(forecasts, clustered_panel, kmeans_result)``; both frames read the written files, so
    later steps start from a short lineage.
    """
    stats = list(preset.stats)
    if refine:
        result = clustering.lloyd_kmeans(panel, stats, start, preset.max_rounds)
    else:
        result = clustering.KMeansResult(centres=list(start), counts={}, rounds=0, converged=True)
    centres = write_parquet(clustering.centres_with_counts(spark, result, stats, count_col=None), f"{out_dir}/centres")
    clustered = clustering.assign_clusters(panel, stats, result.centres, cols.cluster)
    clustered = write_parquet(clustered.select(*panel_columns), f"{out_dir}/clustered")
    fc = peers.peer_mean_forecast(clustered, cols, preset.current_period, preset.band, stats)
    fc = write_parquet(fc, f"{out_dir}/forecasts")
    outputs = {"centres": centres, "clustered": clustered, "forecasts": fc}
    if list_edges:
        edges = peers.match_edges(clustered, cols, preset.current_period, preset.band)
        outputs["matches"] = write_parquet(edges, f"{out_dir}/matches")
    if csv_export:
        from cohortcast.sources.csv_io import write_csv

        for name, df in outputs.items():
            write_csv(df, f"{out_dir}/{name}_csv")
    return fc, clustered, result


def curve_training_moments(clustered: DataFrame, cols: peers.PanelColumns, preset: LeaguePreset,
                           degree: int, shift: float = 0.0, with_ages: bool = False) -> DataFrame:
    """Per current entity and stat: power sums over its matched peers' whole careers.

    A peer's career moments are computed once; each cohort adds them with its edge
    multiplicity, and each entity adds its cohorts.  No edge or training row is materialised.
    ``shift`` centres the ages (for least squares); ``with_ages`` adds ``n_ages``, the number
    of distinct ages among the entity's training rows.
    """
    from cohortcast.operators.regression import moment_aggs

    stats = list(preset.stats)
    long = clustered.select(
        F.col(cols.entity).alias("peer_id"), F.col(cols.age).alias("_age"),
        F.explode(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("y")) for s in stats])).alias("_s"),
    ).select("peer_id", "_age", "_s.stat", "_s.y").filter(F.col("y").isNotNull())
    career = long.groupBy("peer_id", "stat").agg(*moment_aggs(F.col("_age"), F.col("y"), degree, shift=shift))
    cp = peers.cohort_peers(clustered, cols, preset.current_period, preset.band)
    names = [f"S{k}" for k in range(2 * degree + 1)] + [f"T{k}" for k in range(degree + 1)]
    cohort_m = (
        cp.join(career, "peer_id", "inner")
        .groupBy("cluster", "age", "stat")
        .agg(*[F.sum(F.col(n) * F.col("m")).alias(n) for n in names])
    )
    cur = peers.current_rows(clustered, cols, preset.current_period).select(
        F.col(cols.entity).alias("player_id"), F.col(cols.age).alias("age"), F.col(cols.cluster).alias("cluster")
    )
    out = (
        cur.join(cohort_m, ["cluster", "age"], "inner")
        .groupBy("player_id", "stat")
        .agg(F.max("age").alias("cur_age"), *[F.sum(n).alias(n) for n in names])
    )
    if with_ages:
        peer_ages = long.select("peer_id", "stat", "_age").distinct()
        entity_ages = (
            cur.select("player_id", "cluster", "age").distinct()
            .join(cp.select("cluster", "age", "peer_id"), ["cluster", "age"], "inner")
            .join(peer_ages, "peer_id", "inner")
            .groupBy("player_id", "stat").agg(F.count_distinct("_age").alias("n_ages"))
        )
        out = out.join(entity_ages, ["player_id", "stat"], "inner")
    return out


def curve_forecast(clustered: DataFrame, cols: peers.PanelColumns, preset: LeaguePreset, out: str,
                   solver: str = "gd") -> DataFrame:
    """Per current entity: each stat's quadratic peer curve evaluated at its current age + 1.

    ``solver="gd"`` fits by the gradient-descent recurrence (the forecast as specified);
    ``solver="ols"`` fits exact least squares (null below three distinct ages).  Written as
    the forecasts output with the target age; a non-finite value becomes null.
    """
    from cohortcast.operators import regression
    from cohortcast.spec import QUADRATIC_CURVE

    stats = list(preset.stats)
    degree = QUADRATIC_CURVE.degree
    if solver == "gd":
        moments = curve_training_moments(clustered, cols, preset, degree)
        fits = regression.gd_fit(moments, ["player_id", "stat"], QUADRATIC_CURVE, passthrough=["cur_age"])
    elif solver == "ols":
        moments = curve_training_moments(clustered, cols, preset, degree, shift=regression.SHIFT, with_ages=True)
        fits = regression.ols_fit(moments, ["player_id", "stat"], degree, passthrough=["cur_age"])
    else:
        raise ValueError(f"unknown solver {solver!r}")
    target = (F.col("cur_age") + 1).cast("double")
    value = regression.finite_or_null(regression.curve_value(target, degree))
    long = fits.select("player_id", target.alias("age"), "stat", value.alias("value"))
    wide = long.groupBy("player_id", "age").pivot("stat", stats).agg(F.first("value"))
    return write_parquet(wide.select("player_id", "age", *stats), f"{out}/forecasts")
