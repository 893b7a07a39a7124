"""Loads that follow one another: new files, failed overwrites and incremental runs."""

import json
import os

import pytest

from starload import deliveries, pipeline
from starload.plans import activity, catalog
from starload.warehouse import Warehouse


def _song(number):
    return {
        "num_songs": 1, "artist_id": f"A{number}", "artist_latitude": None, "artist_longitude": None, "artist_location": "",
        "artist_name": f"Artist {number}", "song_id": f"S{number}", "title": f"Song {number}", "duration": 100.5, "year": 0,
    }


def _play(number, ts):
    return {
        "artist": f"Artist {number}", "auth": "Logged In", "firstName": "F", "gender": "F", "itemInSession": 0, "lastName": "L",
        "length": 100.5, "level": "free", "location": "X", "method": "PUT", "page": "NextSong", "registration": 1.0,
        "sessionId": 1, "song": f"Song {number}", "status": 200, "ts": ts, "userAgent": "U", "userId": "7",
    }


def _write(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.json", "w") as file:
        file.write("\n".join(r if isinstance(r, str) else json.dumps(r) for r in rows))
    return folder


@pytest.fixture()
def wh(spark, scratch):
    warehouse = Warehouse(spark, f"{scratch}/wh", f"reloads_{os.path.basename(scratch).replace('-', '_')}")
    warehouse.create_missing([*warehouse.specs, *warehouse.side])
    return warehouse


def test_second_song_load_sees_new_files(wh, scratch):
    folder = _write(f"{scratch}/songs", "one", [_song(1)])
    pipeline.stage_songs(wh, folder)
    _write(folder, "two", [_song(2)])
    pipeline.stage_songs(wh, folder, mode="overwrite")
    assert {r.song_id for r in wh.table("staging_songs").collect()} == {"S1", "S2"}


def test_failed_overwrite_keeps_old_rows(wh, scratch):
    pipeline.stage_events(wh, _write(f"{scratch}/good", "a", [_play(1, 1000)]))
    with pytest.raises(Exception, match="bad log line"):
        pipeline.stage_events(wh, _write(f"{scratch}/bad", "a", [_play(2, 2000), "not json"]), mode="overwrite")
    assert [r.ts for r in wh.table("staging_events").collect()] == [1000]
    wh.overwrite("staging_events", wh.table("staging_events").where("ts < 0"))
    assert wh.count("staging_events") == 0


def test_runs_add_up_and_repeat_nothing(wh, scratch):
    songs = _write(f"{scratch}/songs", "one", [_song(1), _song(2)])
    first, second = (_write(f"{scratch}/log{n}", "a", [_play(n, 1000 * n)]) for n in (1, 2))
    for logs, plays in ((first, 1), (second, 2), (second, 2)):
        result = pipeline.run(wh, logs, songs)
        assert result.ok, result.error
        assert wh.table("songplays").select("start_time").distinct().count() == wh.count("songplays") == plays
    assert pipeline.run(wh, first, songs, reset=True).ok and wh.count("songplays") == 1


def test_opening_a_wrong_folder_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, f"{scratch}/nothing", "reloads_nothing").open()


def test_sample_does_not_depend_on_file_splits(spark, data_dir):
    samples = []
    for size in ("128m", "64k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        rows = activity.sampled_plays_by_level(spark, f"{data_dir}/sf0.001").collect()
        samples.append(sorted(map(str, rows)))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] and samples[0]


def test_deliveries_add_to_the_same_tables(wh, scratch, spark):
    songs = _write(f"{scratch}/songs", "one", [_song(1)])
    first = pipeline.load_delivery(wh, _write(f"{scratch}/monday", "a", [_play(1, 1000), _play(2, 2000)]), songs)
    assert first == {"staging_events": 2, "staging_songs": 1, "songplays": 1, "users": 1, "songs": 1, "artists": 1, "time": 2}
    second = pipeline.load_delivery(wh, _write(f"{scratch}/tuesday", "a", [_play(1, 3000)]))
    assert second == {"staging_events": 1, "staging_songs": 0, "songplays": 1, "users": 0, "songs": 0, "artists": 0, "time": 1}
    pipeline.stage_songs(wh, _write(f"{scratch}/late", "two", [_song(2)]))
    assert [(r.songplay_id, r.start_time, r.song_id) for r in pipeline.append_new(wh, "songplays").collect()] == [(2, 2000, "S2")]
    with pytest.raises(FileNotFoundError):
        pipeline.load_delivery(Warehouse(spark, f"{scratch}/none", f"{wh.database}_none"), f"{scratch}/monday")


def test_cancelled_users_leave_all_tables(wh, scratch):
    left = [_play(1, ts) | {"userId": user} for ts, user in ((1000, "8"), (5000, "8"), (1000, "7"), (1000, None))]
    left[1]["page"] = "Cancellation Confirmation"
    pipeline.stage_events(wh, _write(f"{scratch}/logs", "a", [*left, left[0]]))
    wh.append("users", wh.table("staging_events").where("user_id = 8").select(*wh.spec("users").columns))
    assert [tuple(r) for r in pipeline.erase_cancelled_users(wh).collect()] == [(8, 3, 0, 3)]
    assert sorted(str(r.user_id) for r in wh.table("staging_events").collect()) == ["7", "None"]
    assert wh.count("users") == 0 and pipeline.erase_cancelled_users(wh).count() == 0


def test_near_misses_name_the_nearest_song(wh, scratch):
    pipeline.stage_songs(wh, _write(f"{scratch}/songs", "a", [_song(1), _song(1) | {"song_id": "S0", "duration": 101.25}, _song(2)]))
    plays = [_play(1, 1) | {"song": " SONG 1", "length": 101.0}, _play(1, 2), _play(2, 3) | {"length": 101.75}]
    pipeline.stage_events(wh, _write(f"{scratch}/logs", "a", [plays[0], *plays]))
    links = catalog.near_miss_song_links_of(wh.table("staging_events"), wh.table("staging_songs"))
    assert [tuple(r) for r in links.collect()] == [(" SONG 1", "Artist 1", 101.0, 2, "S0", 0.25)]


def test_records_over_several_lines(wh, scratch):
    records = [_play(1, 1000) | {"song": 'a } "quoted" {\n'}, _play(2, 2000), _play(3, 3000) | {"artist": "long" * 65}]
    text = "\n\n".join(json.dumps(r, indent=2) for r in records) + '\n{"ts": 4000} {"ts": '
    rejects = pipeline.stage_events_with_quarantine(wh, _write(f"{scratch}/logs", "a", [text]), multiline=True)
    assert sorted((r.ts, r.song) for r in wh.table("staging_events").collect()) == [
        (1000, 'a } "quoted" {\n'), (2000, "Song 2"), (4000, None),
    ]
    lines = text.split("\n")
    begins = [n for n, line in enumerate(lines, 1) if line == "{"]
    assert sorted((r.line_no, r.column_name) for r in rejects.collect()) == [(begins[2], "artist"), (len(lines), None)]


def test_overwrite_reads_whole_at_every_moment(wh, spark, monkeypatch):
    def rows(*ids):
        return spark.createDataFrame([(i, "A", "B", "F", "free") for i in ids], wh.spec("users").schema)

    def held(warehouse=wh):
        return sorted(r.user_id for r in warehouse.table("users").collect())

    def lost(*_):
        raise RuntimeError("lost")

    wh.append("users", rows(1, 2))
    for step, after in (("_switch", [1, 2]), ("_empty", [3])):
        with monkeypatch.context() as patch:
            patch.setattr(wh, step, lost)
            with pytest.raises(RuntimeError, match="lost"):
                wh.overwrite("users", rows(3))
        assert held() == after
        spark.sql(f"DROP TABLE {wh.qualified('users')}")
        again = Warehouse(spark, wh.root, wh.database)
        again.open()
        assert held(again) == after
    wh.overwrite("users", wh.table("users").where("user_id = 3").union(rows(4)))
    wh.append("users", rows(5))
    assert held() == [3, 4, 5]
    wh.reset()
    wh.append("users", rows(6))
    assert held() == [6]


def test_batches_replace_earlier_attempts(wh, spark):
    frame = lambda *ids: spark.createDataFrame([(i, "A", "B", "F", "free") for i in ids], wh.spec("users").schema)
    wh.append("users", frame(1))
    wh.append("users", frame(2, 3), "monday")
    wh.append("users", frame(2, 4), "monday")
    wh.append("users", frame(5), "tuesday")
    assert sorted(r.user_id for r in wh.table("users").collect()) == [1, 2, 4, 5]
    assert sorted(r.user_id for r in wh.batch("users", "monday").collect()) == [2, 4]
    assert sorted(r.user_id for r in wh.without_batch("users", "monday").collect()) == [1, 5]
    assert wh.batch("users", "sunday").count() == 0


@pytest.mark.parametrize("lost_at", range(5))
def test_failed_deliveries_finish_when_repeated(wh, scratch, monkeypatch, lost_at):
    """Each table's append fails once, before or after its rows are written."""
    pipeline.stage_songs(wh, _write(f"{scratch}/songs", "a", [_song(1)]))
    _write(f"{scratch}/days/1", "a", [_play(1, 1000), "", "no json"])
    _write(f"{scratch}/days/2", "a", [_play(1, 1000), "", "no json"])
    for name in ("b", "c"):
        _write(f"{scratch}/days/2", name, [_play(1, None), _play(1, 3000), _play(2, 4000)])
    append, calls = wh.append, []

    def unsure(name, rows, batch=None):
        calls.append(name)
        if len(calls) - 1 == lost_at and lost_at % 2:
            raise RuntimeError("lost before")
        append(name, rows, batch)
        if len(calls) - 1 == lost_at:
            raise RuntimeError("lost after")

    assert deliveries.load_once(wh, "1", f"{scratch}/days/1").first()[1:] == (1, 0, 1, 1, 1)
    monkeypatch.setattr(wh, "append", unsure)
    with pytest.raises(RuntimeError, match="lost"):
        deliveries.load_once(wh, "2", f"{scratch}/days/2")
    for _ in range(2):
        assert deliveries.load_once(wh, "2", f"{scratch}/days/2").first()[1:] == (1, 2, 3, 0, 2)
    plays = sorted((r.songplay_id, str(r.start_time)) for r in wh.table("songplays").collect())
    assert plays == [(0, "1000"), (1, "None"), (2, "3000")]
    assert wh.count("staging_events") == 4 and wh.count("staging_events_quarantine") == 1
    assert deliveries.load_once(wh, "3", f"{scratch}/days").first()[1:] == (0, 4, 0, 0, 0)


def test_repeated_delivery_stages_its_files_once(wh, scratch, monkeypatch):
    songs, logs = _write(f"{scratch}/songs", "one", [_song(1)]), _write(f"{scratch}/monday", "a", [_play(1, 1000)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(pipeline, "populate", lambda _: 1 / 0)
        pipeline.load_delivery(wh, logs, songs)
    assert pipeline.load_delivery(wh, logs, songs)["songplays"] == 1
    assert wh.count("staging_events") == wh.count("staging_songs") == wh.count("songplays") == 1


def test_command_line_creates_appends_and_loads(wh, scratch, spark, capsys):
    def call(*options):
        assert pipeline.main(["--warehouse", wh.root, "--database", wh.database, *options], spark) == 0
        return dict(line.split("\t") for line in capsys.readouterr().out.splitlines())

    assert set(call("--only", "tables").values()) == {"0"}
    songs = _write(f"{scratch}/songs", "a", [_song(1)])
    first, second = (_write(f"{scratch}/log{n}", "a", [_play(1, n)]) for n in (1, 2))
    call("--log-data", first, "--song-data", songs)
    assert call("--log-data", second, "--song-data", _write(f"{scratch}/none", "a", [""]), "--append")["staging_events"] == "2"
    wh.overwrite("songplays", wh.table("songplays").limit(0))
    assert call("--only", "loads")["songplays"] == "2"
    with pytest.raises(SystemExit):
        call()
