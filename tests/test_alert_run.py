"""Running a batch again must not lose or add alerts."""

from conftest import data_dir
from snapwatch import jobs
from snapwatch.sources.state import latest_version, read_state
from snapwatch.sources.tables import Lake


def test_a_repeated_batch_gives_the_same_alerts_and_state(spark, tmp_path):
    lake = Lake(spark, str(data_dir() / "sf0.001"))
    state, outbox = str(tmp_path / "state"), str(tmp_path / "outbox")

    def run():
        found = jobs.alert_run(spark, lake.captures, lake.watches, lake.courses, lake.baselines, state, outbox, 0)
        return sorted(r.alert_id for r in found.collect()), sorted(map(str, read_state(spark, state).collect()))

    first = run()
    assert first[0] and run() == first
    assert latest_version(spark, state) == 0 and latest_version(spark, state, before=0) is None
