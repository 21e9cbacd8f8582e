"""Physical plan shapes: broadcast dimensions, pushed-down scans, no Python on the mart path."""

import pytest

from skyledger import jobs


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_place_dimension_is_broadcast(spark, sf001):
    plan = _plan(jobs.daily_facts(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("name", ["monthly_summary", "rainfall_patterns", "temperature_trends", "dashboard_measures",
                                  "climate_normals", "seasonal_rainfall", "latest_temperature"])
def test_summaries_scan_the_history_once_without_python(spark, sf001, name):
    query = getattr(jobs, name)(spark, sf001)
    assert query._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
    plan = _plan(query)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(jobs.high_water_marks(spark, sf001))
    assert "ReadSchema: struct<province_name:string,obs_time:string>" in plan


def test_fetch_log_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.fetch_status_summary(spark, sf001).where("run_id = 1"))
    assert "PushedFilters: [IsNotNull(run_id), EqualTo(run_id,1)]" in plan


def test_first_arrival_has_partial_aggregate(spark, sf001):
    plan = _plan(jobs.deduplicate_observations(spark, sf001))
    assert "partial_min" in plan and "Window" not in plan
