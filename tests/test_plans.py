"""The physical plans have the shape the jobs rely on at scale."""

import contextlib
import io

from promptledger.operators import listing, report
from promptledger.plans import analytics, intake
from promptledger.sources import tables
from promptledger.sources.store import append_logs, read_store


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_time_bounds_prune_store_partitions(spark, small_dir, tmp_path):
    store = str(tmp_path / "store")
    append_logs(tables.request_logs(spark, small_dir), store, "b")
    listed = listing.list_requests(read_store(spark, store), date_from="2025-03-01", date_to="2025-03-02")
    plan = plan_of(listed)
    partition_filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert ">= 2025-03-01" in partition_filters and "<= 2025-03-02" in partition_filters


def test_only_provider_calls_and_bound_parsing_run_python(spark, mid_dir):
    logs = tables.request_logs(spark, mid_dir)
    for df in [
        report.history_report(logs),
        listing.list_requests(logs, date_from="2025-01-01"),
        analytics.latency_percentiles_by_model_job(spark, mid_dir),
        intake.parse_requests_job(spark, mid_dir),
        intake.resolve_models_job(spark, mid_dir),
        analytics.near_duplicate_prompts_job(spark, mid_dir),
    ]:
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_model_resolution_needs_no_join(spark, mid_dir):
    plan = plan_of(intake.resolve_models_job(spark, mid_dir))
    assert "Join" not in plan


def test_aggregations_combine_before_the_shuffle(spark, mid_dir):
    plan = plan_of(analytics.latency_rollup_hourly_job(spark, mid_dir))
    assert "partial_avg" in plan and "partial_count" in plan
