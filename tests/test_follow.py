"""Sessions and upgrades followed over a stream equal the same results over all rows at once."""

from __future__ import annotations

import random

import pytest

from conftest import bag
from rows import events
from starmart.streaming import adverts_to_upgrades, listening_sessions

DAY, HOUR, MINUTE = 86_400_000, 3_600_000, 60_000
START = 1740787200000  # 2025-03-01 00:00 UTC


def _file(day: int) -> str:
    return f"log_data/2025/03/2025-03-{day + 1:02d}-events-00.json"


def _made_up_log() -> list[dict]:
    """Ten days of two listeners' events, some filed up to three days late and some twice."""
    rng = random.Random(3)
    rows = []
    for day in range(10):
        for _ in range(25):
            ts = START + day * DAY + rng.randrange(0, 4 * HOUR, 5 * MINUTE)
            page = rng.choice(["NextSong", "NextSong", "Roll Advert", "Submit Upgrade", "Home"])
            row = {"ts": ts, "page": page, "userId": rng.choice("78"), "itemInSession": rng.randrange(3)}
            late = [rng.choice([0, 0, 1, 3]) for _ in range(rng.choice([1, 1, 2]))]
            rows += [{**row, "source_path": _file(day + d)} for d in late]
    return rows


def _follow(spark, scratch_dir, job, rows, cuts):
    """Run the job after each group of days; the last run has nothing new."""
    args = (f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    for first, after in zip([0, *cuts], [*cuts, 99]):
        landed = [r for r in rows if first <= int(r["source_path"][-17:-15]) - 1 < after]
        events(spark, *landed).write.parquet(f"{args[0]}/{first}")
        job(spark, *args)
    return job(spark, *args)


def _sessions(rows):
    played = {(r["userId"], r["ts"], r["itemInSession"]) for r in rows if r["page"] == "NextSong"}
    out = []
    for user, ts, _ in sorted(played):
        if out and out[-1][0] == user and ts - out[-1][2] < 30 * MINUTE:
            out[-1] = (user, out[-1][1], ts, out[-1][3] + 1)
        else:
            out.append((user, ts, ts, 1))
    return out


def _upgrades(rows):
    upgrades = [(r["userId"], r["ts"]) for r in rows if r["page"] == "Submit Upgrade"]
    adverts = {(r["userId"], r["ts"]) for r in rows if r["page"] == "Roll Advert"}
    return [(u, ts, min((t for v, t in upgrades if v == u and ts <= t <= ts + HOUR), default=None)) for u, ts in adverts]


def _ms(value):
    from datetime import datetime

    return round((value - datetime(1970, 1, 1)).total_seconds() * 1000) if isinstance(value, datetime) else value


@pytest.mark.parametrize("cuts", [[], [4], [2, 3, 7]])
@pytest.mark.parametrize("job, model", [(listening_sessions, _sessions), (adverts_to_upgrades, _upgrades)])
def test_any_split_into_runs_equals_all_rows_at_once(spark, scratch_dir, job, model, cuts):
    rows = _made_up_log()
    got = _follow(spark, scratch_dir, job, rows, cuts)
    assert bag(tuple(map(_ms, r)) for r in got.collect()) == bag(model(rows))


def test_events_of_closed_sessions_are_forgotten(spark, scratch_dir):
    rows = [{"ts": START + d * DAY, "source_path": _file(d)} for d in range(8)]
    assert _follow(spark, scratch_dir, listening_sessions, rows, [7]).count() == 8
    # Days 5 to 8 can still get late plays.
    assert spark.read.parquet(f"{scratch_dir}/out/open1").count() == 4


def test_a_play_filed_too_late_is_dropped(spark, scratch_dir):
    rows = [{"ts": START, "source_path": _file(0)}, {"ts": START + HOUR, "source_path": _file(5)}]
    assert _follow(spark, scratch_dir, listening_sessions, rows, [3]).count() == 1


def test_a_batch_stopped_before_its_end_counts_once(spark, scratch_dir, monkeypatch):
    from starmart.streaming import follow

    rows = [{"ts": START + d * DAY, "source_path": _file(d)} for d in range(8)]
    args = (f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    events(spark, *rows[:5]).write.parquet(f"{args[0]}/a")
    listening_sessions(spark, *args)
    events(spark, *rows[5:]).write.parquet(f"{args[0]}/b")
    with monkeypatch.context() as broken:
        broken.setattr(follow, "_after_closed_sessions", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            listening_sessions(spark, *args)
    assert listening_sessions(spark, *args).count() == 8


def test_repeated_plays_are_removed_by_one_shuffle(spark):
    """Taking plays from new events moves nothing; repeats go once the stored rows are added."""
    from starmart.streaming.follow import _adverts_and_upgrades, _played

    for pick in (_played, _adverts_and_upgrades):
        picked = pick(events(spark, {"ts": START}, {"ts": START}))
        assert "Exchange" not in picked._jdf.queryExecution().executedPlan().toString()
