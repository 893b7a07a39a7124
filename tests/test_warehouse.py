"""Warehouse tables: typed creation, all-or-nothing appends, reopening and the pipeline's stop rule."""

import os

import pytest
from pyspark.sql import functions as F

from starload import pipeline
from starload.warehouse import Warehouse
from tests.fixtures import E1, EVENTS, events_df, songs_df, with_changes


def _wh(spark, scratch, name="w"):
    w = Warehouse(spark, os.path.join(scratch, name), database=f"{name}{abs(hash(scratch)) % 10**8}")
    w.reset()
    return w


def test_first_load_and_rerun(spark, scratch):
    wh = _wh(spark, scratch)
    pipeline.load_staging(wh, events_df(spark), songs_df(spark))
    first = pipeline.populate(wh)
    assert first == {"songplays": 4, "users": 4, "songs": 4, "artists": 4, "time": 6}
    assert pipeline.populate(wh) == {"songplays": 0, "users": 0, "songs": 0, "artists": 0, "time": 0}
    ids = [r[0] for r in wh.table("songplays").select("songplay_id").collect()]
    assert sorted(ids) == [0, 1, 2, 3]


def test_null_user_fails_songplays_and_stops(spark, scratch):
    wh = _wh(spark, scratch, "n")
    bad = with_changes(E1, user_id=None)
    pipeline.load_staging(wh, events_df(spark, EVENTS + [bad]), songs_df(spark))
    with pytest.raises(Exception):
        pipeline.populate(wh)
    assert wh.count("songplays") == 0 and wh.count("users") == 0


def test_null_user_unmatched_song_fails_users_on_empty_target(spark, scratch):
    wh = _wh(spark, scratch, "u")
    bad = with_changes(E1, user_id=None, song="Nowhere")
    pipeline.load_staging(wh, events_df(spark, EVENTS + [bad]), songs_df(spark))
    with pytest.raises(Exception):
        pipeline.populate(wh)
    assert wh.count("songplays") == 4
    assert wh.count("users") == 0 and wh.count("songs") == 0


def test_null_ts_reaches_songplays_every_run_and_fails_empty_time(spark, scratch):
    wh = _wh(spark, scratch, "t")
    bad = with_changes(E1, ts=None)
    pipeline.load_staging(wh, events_df(spark, EVENTS + [bad]), songs_df(spark))
    with pytest.raises(Exception):
        pipeline.populate(wh)
    assert wh.count("time") == 0
    assert wh.count("songplays") == 5


def test_reopen_in_new_session(spark, scratch):
    wh = _wh(spark, scratch, "r")
    pipeline.load_staging(wh, events_df(spark), songs_df(spark))
    pipeline.populate(wh)
    for name in wh.specs:
        spark.sql(f"DROP TABLE IF EXISTS {wh.qualified(name)}")
    again = Warehouse(spark.newSession(), wh.root, database=wh.database)
    again.open()
    counts = {r.table_name: r.row_count for r in again.row_counts().collect()}
    assert counts["songplays"] == 4 and counts["time"] == 6 and counts["staging_events"] == 7
    again.reset()
    assert all(r.row_count == 0 for r in again.row_counts().collect())


def test_create_missing_keeps_rows(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "c"), database=f"c{abs(hash(scratch)) % 10**8}")
    wh.create("users")
    wh.append("users", events_df(spark).select("user_id", "first_name", "last_name", "gender", "level").where(F.col("user_id").isNotNull()))
    created = wh.create_missing()
    assert "users" not in created and len(created) == 6
    assert wh.count("users") == 6
    assert wh.table("time").schema == wh.spec("time").schema
