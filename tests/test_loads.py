"""The store of extracted rows and the log of alert state, against the jobs that read everything anew."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from snapwatch import jobs
from snapwatch.plans import alerts, loads, state_log
from snapwatch.sources.responses import responses
from snapwatch.sources.tables import Lake

from conftest import data_dir


def rows(df):
    return Counter(map(str, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loads_add_every_row_once_and_serve_the_alert_jobs(spark, tmp_path, folder):
    root = str(data_dir() / folder)
    lake, store = Lake(spark, root), str(tmp_path / "store")
    days = [r[0] for r in lake.captures.select(F.to_date("landed_ts").alias("d")).distinct().orderBy("d").collect()]
    for upto in (days[len(days) // 3], days[len(days) // 3], days[len(days) // 2], None, None):
        loads.load_waiting(spark, lake.captures, store, upto)
    summary = loads.load_summary(spark, store, lake.courses)
    assert rows(summary.select("load_date", "source", "poll_day", "responses", "failed", "rows_added")) == rows(jobs.extraction_loads_job(spark, root))

    total = summary.agg(F.sum("responses"), F.sum("failed"), F.sum("rows_added")).first()
    outcomes = jobs.classify_captures_job(spark, root)
    extracted = [jobs.board_rows_job, jobs.slot_rows_job, jobs.showtimes_a_job, jobs.showtimes_b_job, jobs.variation_options_job, jobs.product_variants_job]
    assert tuple(total) == (outcomes.count(), outcomes.where("not ok").count(), sum(job(spark, root).count() for job in extracted))
    assert spark.read.parquet(f"{store}/failed").count() == total[1]

    found = loads.stored_responses(spark, store)
    assert rows(alerts.watch_responses(found, lake.watches, lake.courses, lake.baselines)[0]) == rows(jobs.alert_outbox_job(spark, root)) != {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_the_log_restores_every_day(spark, folder):
    lake = Lake(spark, str(data_dir() / folder))
    log = state_log.baseline_changes(responses(lake.captures), lake.watches, lake.courses, lake.baselines).cache()
    days = sorted(r[0] for r in log.select("day").distinct().collect())
    known = lake.watches.select("watch_id")
    for day in (days[len(days) // 4], days[len(days) // 2], days[-1]):
        upto = lake.captures.where(F.to_date("poll_ts") <= F.lit(day))
        want = alerts.final_baselines(upto, lake.watches, lake.courses, lake.baselines).join(known, "watch_id", "left_semi").select("watch_id", "item").distinct()
        base = lake.baselines.join(known, "watch_id", "left_semi")
        assert rows(state_log.state_on(log, base, day)) == rows(want)
    assert set(log.groupBy("watch_id", "day", "item").count().select("count").distinct().toPandas()["count"]) == {1}
    assert log.where("change = 'removed'").count() > 0 and days[0] >= dt.date(2000, 1, 1)
