"""Physical plans: JVM-only jobs stay out of Python, and filters and column pruning reach the scan."""

import pytest

from snapwatch import jobs

from conftest import data_dir

PYTHON_NODES = ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")

# Jobs made only of Spark built-ins: no row or batch crosses into Python.
JVM_ONLY = [
    "classify_captures", "capture_quality", "landing_delay", "active_polls", "csrf_tokens",
    "jsonld_blocks", "product_variants", "variation_options", "slot_rows", "showtimes_a",
    "showtimes_b", "premium_showtimes", "title_matches", "showtime_digests", "product_keys",
    "matched_variants", "stock_verdicts", "best_source", "active_watches", "watch_dates",
    "due_requests", "unread_commands", "command_assignments", "rejected_keys", "next_offsets",
    "current_params", "change_summaries", "list_replies", "command_replies", "card_state_rows",
    "flagged_payments", "scheduled_totals", "card_progress", "clean_amounts", "events_since_reset",
    "latest_spend", "toggled_off", "replayed_card_state", "progress_statement", "expire_baselines",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, name):
    plan = _plan(getattr(jobs, f"{name}_job")(spark, str(data_dir() / "sf0.001")))
    assert not [n for n in PYTHON_NODES if n in plan], plan


def _scans(df):
    jdf = df._jdf.queryExecution().executedPlan()
    return [line for line in jdf.toString().splitlines() if "FileScan parquet" in line]


def test_slot_feed_scan_is_filtered_and_pruned(spark):
    scans = [s for s in _scans(jobs.slot_rows_job(spark, str(data_dir() / "sf0.001"))) if "captures" in s]
    assert scans and all("EqualTo(source,slots)" in s for s in scans)
    assert all("url" not in s.split("ReadSchema:")[1] and "landed_ts" not in s.split("ReadSchema:")[1]
               for s in scans)


def test_stock_scan_reads_only_stock_sources(spark):
    scans = [s for s in _scans(jobs.best_source_job(spark, str(data_dir() / "sf0.001"))) if "captures" in s]
    assert scans and all("StringStartsWith(source,stock_)" in s or "In(source" in s for s in scans)
