"""Daily command runs and owners' activity against reading the messages one by one."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from snapwatch.operators import commands as cmd
from snapwatch.plans import command_runs
from snapwatch.sources.tables import Lake

from conftest import data_dir

FIXED = {("updememdt", 2): [("ememdt", 1)], ("updemejoindt", 2): [("emejoindt", 1)],
         ("upda", 3): [("megat", 1), ("megatdt", 2), ("mxdt", 2), ("cgvmxdt", 2)], ("updmega", 3): [("megat", 1), ("megatdt", 2), ("mxdt", 2)]}


def listed(values):
    return cmd.SUMMARY_SEP.join(f"{k}:{values.get(k) or ''}" for k in cmd.PARAM_KEYS)


def read_one(text, values):
    """Apply a message to an owner's values; returns (accepted writes, rejected writes, reply or None)."""
    parts = (text or "").split("/")
    verb = parts[0], len(parts)
    if verb in FIXED:
        values.update({k: parts[i] for k, i in FIXED[verb]})
        return len(FIXED[verb]), 0, None
    if verb == ("upd", 3):
        if parts[1].lower() in values:
            values[parts[1].lower()] = parts[2]
            return 1, 0, None
        return 0, 1, cmd.REJECT_PREFIX + parts[1]
    return 0, 0, {("list", 2): listed(values), ("help", 2): cmd.HELP_TEXT}.get(verb)


def saved(lake):
    values = defaultdict(dict)
    for r in lake.params.collect():
        values[r["owner_id"]][r["key"].lower()] = r["value"]
    return values, {r["owner_id"]: r["last_id"] for r in lake.offsets.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_runs_equal_reading_day_by_day(spark, tmp_path, folder):
    lake = Lake(spark, str(data_dir() / folder))
    values, last = saved(lake)
    messages = sorted({(r["sent_ts"].date(), r["owner_id"], r["update_id"], r["text"]) for r in lake.commands.collect()}, key=lambda m: (m[0], m[1], m[2]))
    runs, wrote, replies = {}, set(), Counter()
    opened = dict(last)
    for day, owner, update, text in messages:
        if (day, owner) not in runs:
            opened[owner] = last.get(owner)
        if opened[owner] is not None and update <= opened[owner]:
            continue
        accepted, _, reply = read_one(text, values[owner])
        wrote |= {(day, owner)} if accepted else set()
        runs[day, owner] = update, listed(values[owner]) if (day, owner) in wrote else None
        last[owner] = update
        replies[day, owner] += reply is not None

    def catch_up(name, dates):
        state, out = str(tmp_path / name / "state"), str(tmp_path / name / "out")
        for day in dates:
            command_runs.catch_up(spark, lake.commands, lake.offsets, lake.params, state, out, upto=day)
        return state, out

    days = sorted({m[0] for m in messages})
    state, out = catch_up("stepwise", [days[len(days) // 3], days[len(days) // 2], None, None])
    whole = catch_up("whole", [None])[1]
    want = {(owner, day, update, summary) for (day, owner), (update, summary) in runs.items()}
    for path in (out, whole):
        got = command_runs.run_results(spark, path).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)
    told = lambda path: Counter(tuple(r) for r in command_runs.run_replies(spark, path).collect())
    assert told(out) == told(whole)
    per_run = Counter((r["run_date"], r["owner_id"]) for r in command_runs.run_replies(spark, out).where("kind != 'summary'").collect())
    assert per_run == +replies


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_activity_equals_reading_all_messages(spark, folder):
    lake = Lake(spark, str(data_dir() / folder))
    values, last = saved(lake)
    messages = sorted({(r["owner_id"], r["update_id"], r["sent_ts"].date(), r["text"]) for r in lake.commands.collect()}, key=lambda m: m[:2])
    want, newest, wrote = defaultdict(lambda: [0, 0, 0, 0]), {}, set()
    for owner, update, day, text in messages:
        if owner not in last or update > last[owner]:
            accepted, rejected, reply = read_one(text, values[owner])
            for i, n in enumerate((1, accepted, rejected, int(reply is not None))):
                want[owner, day][i] += n
            newest[owner] = day
            wrote |= {owner} if accepted else set()
    for owner in wrote:
        want[owner, newest[owner]][3] += 1
    got = cmd.owner_activity(lake.commands, lake.offsets, lake.params).collect()
    assert {(r["owner_id"], r["day"]): list(r)[2:] for r in got} == dict(want)
    unread = cmd.unread_commands(lake.commands, lake.offsets)
    judged = cmd.judge_writes(cmd.command_assignments(unread), lake.params)
    assert sum(r["replies"] for r in got) == cmd.command_replies(unread, judged, lake.params).count()


def test_a_bad_value_stops_only_its_watches(spark):
    # Made-up parameters: one owner's dates are unreadable, the other's list holds a repeated and a malformed date.
    params = spark.createDataFrame([(1, "mxdt", "2026-04-01"), (1, "megatdt", "20260401"), (1, "emejoindt", "20260230"),
                                    (2, "ememdt", "20260401,20260401,x,20260402"), (2, "megatdt", "20260401\n"), (2, "megat", "")], "owner_id long, key string, value string")
    watches = spark.createDataFrame([(10 * o + i, o, k) for o in (1, 2) for i, k in enumerate(("board", "slots", "screens_b", "title", "stock"))],
                                    "watch_id long, owner_id long, kind string")
    got = sorted((r["watch_id"], str(r["watch_date"])) for r in cmd.retarget_watches(watches, params, dt.date(2026, 3, 1)).collect())
    assert got == [(14, "None"), (21, "2026-04-01"), (21, "2026-04-02"), (24, "None")]
