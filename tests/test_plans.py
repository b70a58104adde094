"""Physical plans: pushed filters, pruned scans, broadcast dimensions, no row-wise Python."""

from __future__ import annotations

import pytest

from tarmac.plans import exploration, modeling, operations, quality


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(exploration.segment_delay_means(spark, sf001))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(Cancelled), IsNotNull(Diverted)" in scan
    assert "EqualTo(Cancelled,0)" in scan
    read = scan.split("ReadSchema: ")[1]
    assert "TailNum" not in read and "CarrierDelay" not in read


@pytest.mark.parametrize("query", [quality.aircraft_age_delays, quality.aircraft_match_coverage,
                                   modeling.saved_dictionary_encoding, exploration.holiday_flag])
def test_dimension_joins_are_broadcast(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("query", [exploration.segment_delay_means, exploration.route_delay_profile,
                                   exploration.carrier_performance_summary,
                                   quality.duplicate_record_report,
                                   modeling.naive_forecast_metrics])
def test_no_row_wise_python(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rank_test_python_runs_on_result_rows_only(spark, sf001):
    plan = _plan(exploration.delay_kruskal_wallis(spark, sf001))
    top = plan.splitlines()[:4]
    assert any("ArrowEvalPython" in line for line in top)


@pytest.mark.parametrize("query", [exploration.segment_delay_means, exploration.delay_box_stats,
                                   exploration.daily_delay_series, quality.route_distance_fill])
def test_no_window_over_fact_rows(spark, sf001, query):
    assert "Window [" not in _plan(query(spark, sf001))


def test_daily_delay_parts_add_up(spark, sf001):
    rows = {r.flight_date: r for r in operations.daily_delay_decomposition(spark, sf001).collect()}
    days = sorted(rows)
    for i in range(3, len(days) - 3):
        row, around = rows[days[i]], [rows[d] for d in days[i - 3:i + 4]]
        assert (days[i + 3] - days[i - 3]).days == 6
        assert abs(row.trend - sum(r.mean_delay for r in around) / 7) < 1e-9
        assert abs(sum(r.seasonal for r in around)) < 1e-9
        assert abs(row.trend + row.seasonal + row.residual - row.mean_delay) < 1e-9
    assert rows[days[2]].trend is None and rows[days[2]].residual is None
