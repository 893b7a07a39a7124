"""Reports without reference SQL, against plain counts."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from starload.plans import core, sketches
from starload.plans.common import listen_events


def test_event_times_as_whole_second_timestamps(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    times = {r.ts for r in listen_events(spark, folder).select("ts").collect()}
    want = {(ms, datetime(1970, 1, 1) + timedelta(seconds=ms // 1000)) for ms in times}
    assert {(r.start_time, r.t) for r in core.epoch_to_timestamp(spark, folder).collect()} == want
    rows = core.derived_table(spark, folder).collect()
    assert {(r.start_time, r.t) for r in rows} == want and all(r.seconds == r.start_time // 1000 for r in rows)


def test_approximate_reports_are_near_exact_counts(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    events = listen_events(spark, folder).select("page", "user_id", "ts", "song", "artist", "session_id").collect()
    plays = [e for e in events if e.page == "NextSong"]
    users, sessions = defaultdict(set), defaultdict(list)
    for e in plays:
        users[date(1970, 1, 1) + timedelta(milliseconds=e.ts)].add(e.user_id)
    got = {r.day: r.listeners_est for r in sketches.approx_daily_listeners(spark, folder).collect()}
    assert got == {day: pytest.approx(len(ids - {None}), rel=0.05, abs=1) for day, ids in users.items()}
    songs = Counter((e.song, e.artist) for e in plays)
    top = {(r.song, r.artist): r.plays_est for r in sketches.approx_top_songs(spark, folder).collect()}
    assert top == {song: n for song, n in songs.items() if n >= len(plays) / 100} and top
    for e in events:
        if e.user_id is not None and e.session_id is not None:
            sessions[e.user_id, e.session_id].append(e.ts)
    lengths = sorted(max(times) - min(times) for times in sessions.values())
    for row in sketches.approx_session_length_quantiles(spark, folder).collect():
        place = row.q * len(lengths)
        assert lengths[max(0, int(place * 0.99) - 2)] <= row.value <= lengths[min(len(lengths) - 1, int(place * 1.01) + 2)]
