"""Loading raw JSON files: mapping, conversions, truncation, bad records and the error budget.

All JSON text below is made up for the tests.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from starload import pipeline, schemas
from starload.sources.json_files import read_json_lines
from starload.sources.json_load import LoadError, parse_records, truncate_utf8
from starload.warehouse import Warehouse
from tests.fixtures import sorted_rows


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def _event(**changes):
    base = {
        "artist": "Nova", "auth": "Logged In", "firstName": "Ada", "gender": "F", "itemInSession": 0,
        "lastName": "Lind", "length": 200.5, "level": "free", "location": "Town, ST", "method": "PUT",
        "page": "NextSong", "registration": 1540000000000, "sessionId": 10, "song": "Tide", "status": 200,
        "ts": 1541289600000, "userAgent": "agent/x", "userId": "39",
    }
    base.update(changes)
    return json.dumps(base)


def _song(**changes):
    base = {
        "num_songs": 1, "artist_id": "AR1", "artist_latitude": 38.75, "artist_longitude": -9.125,
        "artist_location": "Lisbon", "artist_name": "Nova", "song_id": "SO1", "title": "Tide",
        "duration": 200.5, "year": 2001,
    }
    base.update(changes)
    return json.dumps(base)


@pytest.fixture()
def wh(spark, scratch):
    w = Warehouse(spark, os.path.join(scratch, "wh"), database=f"t{abs(hash(scratch)) % 10**8}")
    w.reset()
    return w


def test_event_mapping_and_conversions(spark, scratch, wh):
    root = os.path.join(scratch, "files")
    _write(root, "log_data/2018/11/a.json", _event() + "\n   \n" + _event(userId="", itemInSession="3") + "\n")
    _write(root, "log_data/deeper/still/b.json", _event(sessionId=17, extra="ignored"))
    pipeline.stage_events(wh, os.path.join(root, "log_data"))
    rows = wh.table("staging_events")
    assert rows.count() == 3
    assert sorted_rows(rows, "user_id", "session_id", "item_in_session") == [(39, "10", 0), (39, "17", 0), (None, "10", 3)]


@pytest.mark.parametrize(
    "bad",
    [_event(itemInSession="abc"), _event(userId=3000000000), '{"artist": "cut off', "[1, 2]", _event(userAgent="x" * 257)],
    ids=["not_a_number", "out_of_range", "cut_off", "not_object", "too_long"],
)
def test_one_bad_event_fails_the_load_and_writes_nothing(spark, scratch, wh, bad):
    root = os.path.join(scratch, "files")
    _write(root, "log_data/a.json", _event() + "\n" + bad + "\n")
    with pytest.raises(Exception):
        pipeline.stage_events(wh, os.path.join(root, "log_data"))
    assert wh.count("staging_events") == 0


def test_quarantine_reasons_and_positions(spark, scratch, wh):
    root = os.path.join(scratch, "files")
    lines = [_event(), "", _event(itemInSession="x"), "not json", _event(userAgent="é" * 129), _event(userId="")]
    _write(root, "log_data/a.json", "\n".join(lines))
    bad = pipeline.stage_events_with_quarantine(wh, os.path.join(root, "log_data"), relative_to=root)
    assert sorted_rows(bad, "line_no", "reason", "column_name") == [
        (3, "bad_value", "item_in_session"), (4, "not_object", None), (5, "too_long", "user_agent")
    ]
    assert wh.count("staging_events") == 2


def test_song_auto_mapping_truncation_and_budget(spark, scratch, wh):
    root = os.path.join(scratch, "files")
    _write(root, "song_data/A/a.json", _song(year="1999", Song_Id="x", track_id="T"))
    _write(root, "song_data/B/C/b.json", _song(song_id="SO2", title="x" * 300) + "\n" + _song(song_id="SO3", title="é" * 200) + "\n")
    _write(root, "song_data/c.json", _song(song_id="SO4", title="a" * 255 + "é", year=""))
    _write(root, "song_data/d.json", _song(song_id="SO5", year="abc") + "\n" + '{"cut": ')
    report = pipeline.stage_songs(wh, os.path.join(root, "song_data"), relative_to=root)
    assert report.bad_records == 2 and not report.failed
    songs = wh.table("staging_songs")
    got = {r.song_id: r for r in songs.collect()}
    assert got["SO1"].year == 1999
    assert len(got["SO2"].title) == 256
    assert len(got["SO3"].title) == 128 and len(got["SO3"].title.encode()) == 256
    assert got["SO4"].title == "a" * 255 and got["SO4"].year is None
    rejects = sorted_rows(wh.table("staging_songs_rejects"), "file_path", "record_no", "reason", "column_name")
    assert rejects == [("song_data/d.json", 1, "bad_value", "year"), ("song_data/d.json", 2, "not_object", None)]


@pytest.mark.parametrize("bad,fails", [(249, False), (250, True)])
def test_error_budget(spark, scratch, wh, bad, fails):
    root = os.path.join(scratch, "files")
    lines = [_song(song_id=f"SO{i}") for i in range(10)] + [_song(song_id=f"B{i}", year="abc") for i in range(bad)]
    _write(root, "song_data/a.json", "\n".join(lines))
    if fails:
        with pytest.raises(LoadError):
            pipeline.stage_songs(wh, os.path.join(root, "song_data"), relative_to=root)
        assert wh.count("staging_songs") == 0
    else:
        report = pipeline.stage_songs(wh, os.path.join(root, "song_data"), relative_to=root)
        assert report.bad_records == 249
        assert wh.count("staging_songs") == 10


def test_nested_path_and_path_count(spark):
    lines = spark.createDataFrame([('{"a": {"b": [1, 2]}}',)], "line string")
    schema = schemas.struct_type("x int")
    out = parse_records(lines, schema, ["$['a']['b'][1]"])
    assert out.select("x").first()[0] == 2
    with pytest.raises(ValueError):
        parse_records(lines, schema, ["$['a']", "$['b']"])


def test_truncate_utf8_never_splits_a_character(spark):
    df = spark.createDataFrame([("a" * 255 + "é",), ("日" * 100,), ("short",)], "s string")
    out = [r[0] for r in df.select(truncate_utf8(F.col("s"))).collect()]
    assert out[0] == "a" * 255
    assert out[1] == "日" * 85
    assert out[2] == "short"


def test_lines_are_read_at_any_depth(spark, scratch):
    _write(scratch, "log_data/x/y/z/deep.json", "{}\n{}\n")
    lines = read_json_lines(spark, os.path.join(scratch, "log_data"), relative_to=scratch)
    assert sorted_rows(lines, "file_path", "line_no") == [("log_data/x/y/z/deep.json", 1), ("log_data/x/y/z/deep.json", 2)]


def test_each_mapped_text_is_taken_out_once(spark):
    lines = spark.createDataFrame([('{"a": "1", "b": "x"}',)], "line string")
    out = parse_records(lines, schemas.struct_type("a int, b string"), ["$['a']", "$['b']"])
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"['{key}']") for key in "ab"] == [1, 1]
    assert [tuple(row) for row in out.select("a", "b", "_error").collect()] == [(1, "x", None)]
