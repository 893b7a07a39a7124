"""Plays that were loaded several times are counted once. All rows are made up for the tests."""

import os

import pytest

from starload import pipeline
from starload.warehouse import Warehouse

SONG = "song_id string, title string, artist_name string, duration double"


@pytest.fixture()
def wh(spark, scratch):
    warehouse = Warehouse(spark, f"{scratch}/wh", f"recordings_{os.path.basename(scratch).replace('-', '_')}")
    warehouse.create_missing()
    return warehouse


def _fill(wh, songs, plays):
    columns = wh.spec("staging_songs").columns
    rows = wh.spark.createDataFrame(songs, SONG)
    wh.append("staging_songs", rows.selectExpr(*(c if c in rows.columns else f"NULL AS {c}" for c in columns)))
    full = [(i, ts, user, "free", song, artist, "1", None, "U") for i, ts, user, song, artist in plays]
    wh.append("songplays", wh.spark.createDataFrame(full, wh.spec("songplays").schema))


def _rows(wh):
    return sorted((r.songplay_id, r.song_id, r.artist_id) for r in wh.table("songplays").collect())


def test_repeats_and_reissues_are_one_play(wh):
    # S3 and S1 share a recording only by way of S2; songs without a title or length are never the same.
    songs = [("S3", "a", "x", 1.5), ("S2", "a", "x", 1.5), ("S2", "b", "x", 2.0), ("S1", "b", "x", 2.0), ("S1", "b", "x", 2.0)]
    songs += [("S5", None, "x", 1.0), ("S6", None, "x", 1.0), (None, "a", "x", 1.5), ("S7", "a", "x", None), ("S8", "A", "x", 1.5)]
    plays = [(4, 10, 1, "S3", "A3"), (2, 10, 1, "S2", "A2"), (7, 10, 1, "S1", None), (8, 11, 1, "S3", "A3"), (9, 10, 2, "S3", "A3")]
    plays += [(10, 10, 1, None, "A1"), (11, 10, 1, None, "A1"), (12, 10, 1, "S5", None), (13, 10, 1, "S6", None), (14, None, 1, "S9", None)]
    plays += [(15, None, 1, "S9", None), (16, 10, 1, "S8", None)]
    _fill(wh, songs, plays)
    expected = [(2, "S1", "A2"), (8, "S1", "A3"), (9, "S1", "A3"), (10, None, "A1"), (12, "S5", None), (13, "S6", None)]
    expected += [(14, "S9", None), (16, "S8", None)]
    for _ in range(2):
        pipeline.restate_songplays(wh)
        assert _rows(wh) == expected


def test_failed_restatement_keeps_the_fact(wh, monkeypatch):
    _fill(wh, [], [(1, 10, 1, "S1", None), (2, 10, 1, "S1", None)])

    def stop(*_):
        raise OSError("stopped before the switch")

    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "_switch", stop)
        with pytest.raises(OSError):
            pipeline.restate_songplays(wh)
    assert len(_rows(wh)) == 2
    pipeline.restate_songplays(wh)
    assert _rows(wh) == [(1, "S1", None)]
