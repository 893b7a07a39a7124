"""Which lines count as records, how files are read, and merges that write their tables. All rows are made up for the tests."""

import json
import os
import sys
import tracemalloc
import uuid

import pytest
from pyspark.sql import functions as F

from starload import pipeline, schemas
from starload.operators import star
from starload.operators.merge import merge_songs
from starload.operators.ranking import top_with_ties
from starload.plans.audits import out_of_order_pairs
from starload.sources.json_files import RECORDS_AT_ONCE, _objects, many_small_files, read_json_lines, read_lines
from starload.warehouse import Warehouse
from tests.fixtures import EVENTS, event, events_df, songs_df, sorted_rows


@pytest.fixture()
def wh(spark, scratch):
    made = Warehouse(spark, f"{scratch}/wh", f"rules_{uuid.uuid4().hex[:8]}")
    made.create_missing()
    return made


def _write(folder, name, data):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "wb") as file:
        file.write(data)
    return folder


def test_only_a_single_object_is_a_record(spark):
    cases = {
        '{"ts":1}': (1, None),
        ' {"ts":"1"} ': (1, None),
        '{"ts":1,"ts":2}': (2, None),
        '{"song":"}]","ts":3}': (3, None),
        '{"ts":""}': (None, None),
        '{"ts":" "}': (None, "bad_value"),
        '{"ts":1} garbage': (None, "not_object"),
        '{"ts":1}{"ts":2}': (None, "not_object"),
        '{"ts":1},{"ts":2}': (None, "not_object"),
        '{"ts":1},null': (None, "not_object"),
        '{"ts":1}]': (None, "not_object"),
        '{"ts":1}]}': (None, "not_object"),
        "[1]": (None, "not_object"),
    }
    parsed = pipeline.parse_log_lines(spark.createDataFrame([(c,) for c in cases], "line string"))
    assert {r["_raw"]: (r.ts, r["_error"] and r["_error"].reason) for r in parsed.collect()} == cases


def test_paths_come_back_plain_and_invalid_text_is_rejected(spark, scratch):
    folder = _write(f"{scratch}/in", "a b+c%20.json", b'{"ts":1}\n{"song":"\xff","ts":2}\n')
    found = pipeline.parse_log_lines(read_json_lines(spark, folder)).select("file_path", "ts", "_error.reason")
    assert sorted_rows(found) == [("a b+c%20.json", 1, None), ("a b+c%20.json", None, "not_object")]


def test_a_large_log_file_is_read_by_several_tasks(spark, scratch):
    folder = _write(f"{scratch}/in", "log.json", b'{"ts":1}\n\n' * 50_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        counts = read_lines(spark, folder).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(counts) > 1 and sum(r["count"] for r in counts) == 50_000


def test_own_mapping_and_records_over_several_lines(wh, scratch):
    record = {"when": 5, "who": "7"}
    folder = _write(f"{scratch}/in", "log.json", json.dumps(record, indent=2).encode())
    keys = [{"ts": "when", "user_id": "who"}.get(c, c) for c in schemas.STAGING_EVENTS.columns]
    file = _write(f"{scratch}/map", "paths.json", json.dumps({"jsonpaths": [f"$['{k}']" for k in keys]}).encode())
    pipeline.stage_events(wh, folder, paths=pipeline.read_json_paths(wh.spark, file), multiline=True)
    assert sorted_rows(wh.table("staging_events"), "ts", "user_id") == [(5, 7)]


def test_merges_write_their_tables(spark, wh, scratch):
    wh.append("songs", spark.createDataFrame([("S1", "Old", "A1", 1990, 1.0), ("S2", "Kept", "A1", 1991, 2.0)], schemas.SONGS.schema))
    song = {"song_id": "S1", "title": "New", "artist_id": "A1", "year": 0, "duration": 1.5}
    folder = _write(f"{scratch}/songs", "a.json", json.dumps(song).encode())
    for _ in range(2):
        pipeline.merge_song_catalog(wh, folder)
        assert sorted_rows(wh.table("songs")) == [("S1", "New", "A1", 0, 1.5), ("S2", "Kept", "A1", 1991, 2.0)]

    wh.append("users", spark.createDataFrame([(1, "Ada", "Lind", "F", "free"), (9, "Zed", "Yu", "M", "free")], schemas.USERS.schema))
    wh.append("staging_events", events_df(spark, EVENTS[:2]))
    merged = pipeline.merge_user_levels(wh)
    assert sorted_rows(wh.table("users"), "user_id", "level") == [(1, "paid"), (9, "free")]
    assert sorted_rows(merged, "user_id", "changed") == [(1, True), (9, False)]

    first, second = EVENTS[0][15], EVENTS[1][15]
    for _ in range(2):
        history = sorted_rows(pipeline.write_level_history(wh))
        assert history == [(1, "free", first, second, False), (1, "paid", second, None, True)]


def test_guards_read_only_the_period_of_the_batch(spark, wh):
    wh.append("time", star.build_time(events_df(spark)))
    plan = star.build_time(events_df(spark, EVENTS[:2]), wh.table("time"))
    text = plan._jdf.queryExecution().toString()
    assert f"GreaterThanOrEqual(start_time,{EVENTS[0][15]})" in text and f"LessThanOrEqual(start_time,{EVENTS[1][15]})" in text
    assert plan.count() == 0
    wh.append("songplays", star.build_songplays(events_df(spark), songs_df(spark)))
    late = event(EVENTS[0][15] + 1, 1, "free", "10", "NextSong", "Tide", "Nova", 200.5)
    new = star.build_songplays(events_df(spark, [*EVENTS, late]), songs_df(spark), wh.table("songplays"))
    assert sorted_rows(new, "start_time") == [(late[15],)]


def test_pairs_out_of_order_equal_a_full_comparison(spark):
    rows = [("a", (i * 7) % 23 - 3, (i * 5) % 11 * 1_000_000) for i in range(60)] + [("b", i, i) for i in range(9)]
    rows = sorted(set(rows))
    pairs = sum(x[0] == y[0] and x[1] < y[1] and x[2] > y[2] for x in rows for y in rows)
    found = out_of_order_pairs(spark.createDataFrame(rows, "session_id string, item_in_session int, ts long"))
    assert sorted_rows(found) == [("a", pairs)]


def test_ties_at_the_cut_are_all_kept(spark):
    rows = [("a", 5), ("b", 5), ("c", 3), ("d", 3), ("e", 3), ("f", 1), ("g", None)]
    found = top_with_ties(spark.createDataFrame(rows, "name string, plays int"), "plays", 3)
    assert sorted_rows(found, "name", "rank") == [("a", 1), ("b", 1), ("c", 3), ("d", 3), ("e", 3)]


def test_nested_records_are_cut_out_of_a_large_text_without_copying_it():
    text = b'{"a": {"b": "}"},\n "c": 1}\n' * 100_000
    tracemalloc.start()
    lines = [line_no for line_no, _ in _objects(memoryview(text))]
    held = tracemalloc.get_traced_memory()[1] - sys.getsizeof(lines)
    tracemalloc.stop()
    assert len(lines) == 100_000 and lines[-1] == 199_998 and held < 5_000_000


def test_nested_records_keep_their_numbers_beyond_one_batch(spark, scratch):
    count = 2 * RECORDS_AT_ONCE + 1
    with open(f"{scratch}/many.json", "w") as file:
        file.write('{"a":\n 1}\n' * count)
    rows = read_json_lines(spark, scratch, multiline=True).orderBy("record_no").collect()
    assert [(row.record_no, row.line_no) for row in rows] == [(n + 1, 2 * n + 1) for n in range(count)]


def test_songs_from_many_small_files_are_staged_in_few(spark, scratch, wh):
    os.mkdir(f"{scratch}/songs")
    for n in range(100):
        with open(f"{scratch}/songs/{n}.json", "w") as file:
            json.dump({"song_id": f"SO{n}", "year": "bad" if n % 10 == 0 else n}, file)
    pipeline.stage_songs(wh, f"{scratch}/songs")
    assert (wh.count("staging_songs"), len(wh.table("staging_songs").inputFiles())) == (90, 1)
    assert wh.count("staging_songs_rejects") == 10


def test_small_song_files_are_loaded_by_few_tasks(spark, scratch):
    for n in range(300):
        _write(f"{scratch}/in/{n % 40}", f"{n}.json", json.dumps({"song_id": f"S{n}"}).encode())
    with many_small_files(spark):
        lines = read_json_lines(spark, f"{scratch}/in")
        assert lines.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism
        assert lines.count() == 300


def test_merged_songs_are_read_once(spark):
    new = spark.createDataFrame(
        [("S1", "t2", "A", 1, 2.0, "b", 1), ("S1", "t1", "A", 1, 2.0, "a", 2), (None, "t", "A", 1, 2.0, "a", 3)],
        "song_id string, title string, artist_id string, year int, duration double, file_path string, record_no int",
    )
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    prior = spark.createDataFrame([("S1", "z", "A", 1, 2.0), ("S2", None, "A", 1, 2.0), ("S2", "y", "A", 1, 2.0)], new.schema[:5])
    merged = merge_songs(new.mapInArrow(counted, new.schema), prior.select(*schemas.SONGS.columns))
    assert sorted_rows(merged.select("song_id", "title", "source")) == [("S1", "t2", "new"), ("S2", "y", "prior")]
    assert reads.value == 3
