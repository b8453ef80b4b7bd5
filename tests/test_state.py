"""Saved state: text baseline files, versioned writes and the outbox."""

from collections import Counter

from snapwatch.sources import state


def test_text_baselines(spark, tmp_path):
    folder = tmp_path / "state"
    folder.mkdir()
    # Made-up saved state: a message per line (with a blank line and padding), and space-separated times.
    (folder / "board.txt").write_text("  first post \n\nsecond post\n", encoding="utf-8")
    (folder / "screens.txt").write_text("07:20 13:00  25:10\n", encoding="utf-8")
    files = spark.createDataFrame([("board.txt", 1, None), ("screens.txt", 2, None), ("gone.txt", 3, None)],
                                  "file_name string, watch_id bigint, scope date")
    lines = state.read_state_files(spark, str(folder), files.where("watch_id = 1"), "lines")
    assert Counter(r["item"] for r in lines.collect()) == Counter(["first post", "", "second post"])
    tokens = state.read_state_files(spark, str(folder), files.where("watch_id != 1"), "tokens")
    assert Counter(r["item"] for r in tokens.collect()) == Counter(["07:20", "13:00", "", "25:10"])


def test_versions_and_outbox(spark, tmp_path):
    path = str(tmp_path / "baselines")
    a = spark.createDataFrame([(1, None, "x")], "watch_id bigint, scope date, item string")
    b = spark.createDataFrame([(1, None, "y")], "watch_id bigint, scope date, item string")
    assert state.write_state(a, path) == 0
    assert state.write_state(b, path) == 1
    assert [r["item"] for r in state.read_state(spark, path).collect()] == ["y"]
    assert [r["item"] for r in state.read_state(spark, path, version=0).collect()] == ["x"]

    box = str(tmp_path / "outbox")
    rows = spark.createDataFrame([("id1", "hello")], "alert_id string, message string")
    state.write_outbox(rows, box, 7)
    state.write_outbox(rows, box, 7)  # a retried batch replaces its own partition
    state.write_outbox(rows, box, 8)
    assert state.read_outbox(spark, box).count() == 2
    assert state.read_outbox(spark, box, 7).count() == 1
