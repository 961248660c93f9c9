"""Spark jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cohortcast.plans import (
    baseball,
    baseball_sql,
    basketball,
    basketball_sql,
    customers,
    customers_sql,
    feeds,
    feeds_sql,
    reports,
    reports_sql,
)
from tests.helpers import assert_same_bag, data_dir

CASES = {
    "mlb_age_enrich": (baseball.enriched, baseball_sql.MLB_AGE_ENRICH_SQL),
    "player_birth_years": (baseball.player_birth_years, baseball_sql.PLAYER_BIRTH_YEARS_SQL),
    "period_range": (baseball.seasons_in_range, baseball_sql.PERIOD_RANGE_SQL),
    "min_exposure": (baseball.qualified_games, baseball_sql.MIN_EXPOSURE_SQL),
    "drop_incomplete": (baseball.complete_rows, baseball_sql.DROP_INCOMPLETE_SQL),
    "project_rename": (baseball.project_history, baseball_sql.PROJECT_RENAME_SQL),
    "current_snapshot": (baseball.current_snapshot, baseball_sql.CURRENT_SNAPSHOT_SQL),
    "cluster_view": (baseball.cluster_view, baseball_sql.CLUSTER_VIEW_SQL),
    "cluster_profile": (baseball.cluster_profile, baseball_sql.CLUSTER_PROFILE_SQL),
    "assemble_features": (baseball.assemble_features, baseball_sql.ASSEMBLE_FEATURES_SQL),
    "polynomial_features": (baseball.polynomial_features, baseball_sql.POLYNOMIAL_FEATURES_SQL),
    "match_peers": (baseball.match_peers, baseball_sql.MATCH_PEERS_SQL),
    "peer_history": (baseball.peer_history, baseball_sql.PEER_HISTORY_SQL),
    "quadratic_age_features": (baseball.quadratic_age_features, baseball_sql.QUADRATIC_AGE_FEATURES_SQL),
    "peer_next_age": (baseball.peer_next_age, baseball_sql.PEER_NEXT_AGE_SQL),
    "peer_mean_forecast": (baseball.peer_mean_forecast, baseball_sql.PEER_MEAN_FORECAST_SQL),
    "cohort_forecast": (baseball.cohort_forecast, baseball_sql.COHORT_FORECAST_SQL),
    "match_counts": (baseball.match_counts, baseball_sql.MATCH_COUNTS_SQL),
    "distinct_peers": (baseball.distinct_peers, baseball_sql.DISTINCT_PEERS_SQL),
    "peer_trajectories": (baseball.peer_trajectories, baseball_sql.PEER_TRAJECTORIES_SQL),
    "trajectory_with_forecast": (baseball.trajectory_with_forecast, baseball_sql.TRAJECTORY_WITH_FORECAST_SQL),
    "attach_forecast": (baseball.attach_forecast, baseball_sql.ATTACH_FORECAST_SQL),
    "explode_peer_list": (baseball.explode_peer_list, baseball_sql.EXPLODE_PEER_LIST_SQL),
    "listed_peer_history": (baseball.listed_peer_history, baseball_sql.LISTED_PEER_HISTORY_SQL),
    "text_search": (reports.text_search_job, baseball_sql.TEXT_SEARCH_SQL),
    "assign_clusters": (basketball.assign_clusters, basketball_sql.ASSIGN_CLUSTERS_SQL),
    "fill_blanks": (basketball.fill_blanks_job, basketball_sql.FILL_BLANKS_SQL),
    "cast_columns": (basketball.cast_columns, basketball_sql.CAST_COLUMNS_SQL),
    "min_usage": (basketball.min_usage_job, basketball_sql.MIN_USAGE_SQL),
    "per_exposure_rates": (basketball.per_exposure_rates, basketball_sql.PER_EXPOSURE_RATES_SQL),
    "rates_or_zero": (basketball.rates_or_zero_job, basketball_sql.RATES_OR_ZERO_SQL),
    "models_view": (basketball.models_view, basketball_sql.MODELS_VIEW_SQL),
    "dataset_view": (basketball.dataset_view, basketball_sql.DATASET_VIEW_SQL),
    "customer_panel": (customers.customer_panel, customers_sql.CUSTOMER_PANEL_SQL),
    "customer_peer_forecast": (customers.customer_peer_forecast, customers_sql.CUSTOMER_PEER_FORECAST_SQL),
    "customer_holdout_score": (customers.customer_holdout_score, customers_sql.CUSTOMER_HOLDOUT_SCORE_SQL),
    "sort_report": (reports.sort_report, reports_sql.SORT_REPORT_SQL),
    "page_rows": (reports.page_rows, reports_sql.PAGE_ROWS_SQL),
    "last_report_page": (reports.last_report_page, reports_sql.LAST_REPORT_PAGE_SQL),
    "page_groups": (reports.page_groups, reports_sql.PAGE_GROUPS_SQL),
    "batting_upsert": (feeds.batting_upsert, feeds_sql.BATTING_UPSERT_SQL),
    "batting_stream_upsert": (feeds.batting_stream_upsert, feeds_sql.BATTING_UPSERT_SQL),
    "nba_cluster_view": (basketball.nba_cluster_view, basketball_sql.NBA_CLUSTER_VIEW_SQL),
    "mlb_models_view": (baseball.mlb_models_view, baseball_sql.MLB_MODELS_VIEW_SQL),
}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    d = data_dir(folder)
    assert_same_bag(job(spark, d), d, sql)


def test_collect_careers_against_sorted_rows(spark):
    from tests.helpers import duckdb_rows

    d = data_dir("odd")
    _, rows = duckdb_rows(d, "WITH" + baseball_sql._BIRTH_YEARS + "\nSELECT player_id, year_id, stint, age, g, rbi, h FROM enriched")
    want: dict = {}
    for r in rows:
        want.setdefault(r[0], []).append(tuple(r[1:]))
    got = {r.player_id: (r.n_rows, [tuple(x) for x in r.career]) for r in baseball.collect_careers(spark, d).collect()}
    assert set(got) == set(want)

    def key(t):
        return tuple((v is not None, v if v is not None else 0) for v in t)

    for pid, career in want.items():
        assert got[pid] == (len(career), sorted(career, key=key))
