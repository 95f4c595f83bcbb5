"""Plan checks: no cartesian products, no Python outside model fitting, and
filters reaching the Parquet scan."""

import pytest

from vigil.plans import (ar1_reports, config_reports, result_reports, sampling_reports,
                         series_reports, source_reports)

PURE = [
    source_reports.shop_revenue_from_lines, source_reports.no_gaps_series,
    source_reports.no_gaps_shop_revenue, source_reports.shop_daily_latest_load,
    series_reports.canonical_series_all_alerts, series_reports.regularize_series,
    series_reports.holiday_effects, result_reports.anomaly_feed, result_reports.attach_source,
    ar1_reports.zone_revenue_anomaly_feed, sampling_reports.stat_significance,
    config_reports.stale_models, config_reports.config_refit_needed,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", PURE, ids=lambda f: f.__name__)
def test_no_cartesian_and_no_python(spark, sf001, fn):
    plan = plan_text(fn(spark, sf001))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                 "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, node


def test_population_floor_and_null_filters_are_pushed(spark, sf001):
    plan = plan_text(series_reports.canonical_series(spark, sf001))
    assert "GreaterThanOrEqual(visits,50)" in plan
    plan = plan_text(source_reports.no_gaps_series(spark, sf001))
    assert "GreaterThan(qty,5.0)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(source_reports.late_line_share(spark, sf001))
    assert "ReadSchema: struct<line_id:bigint,ts:timestamp_ntz,ingested_at:timestamp_ntz>" in plan
