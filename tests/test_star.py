"""Star builders on the golden staging rows: first load, fan-out, guards and time fields."""

from pyspark.sql import functions as F

from starload.operators import star
from starload.operators.guards import duplicate_keys, not_in
from tests.fixtures import E8, EVENTS, events_df, songs_df, sorted_rows


rows = sorted_rows


def test_first_load_songplays(spark):
    out = star.build_songplays(events_df(spark), songs_df(spark))
    got = rows(out, "songplay_id", "start_time", "song_id")
    assert got == [
        (0, 1541289600000, "SO1"),
        (1, 1541289600999, "SO2"),
        (2, 1546214400000, "SO3"),
        (3, 1546214400000, "SO3"),
    ]


def test_first_load_dimensions(spark):
    ev, so = events_df(spark), songs_df(spark)
    assert rows(star.build_users(ev), "user_id", "level") == [(1, "free"), (1, "paid"), (2, "free"), (3, "paid")]
    songs = star.build_songs(so)
    assert songs.count() == 4
    assert rows(songs.where("song_id = 'SO2'"), "year") == [(0,)]
    artists = star.build_artists(so)
    assert rows(artists, "artist_id") == [("AR1",), ("AR1",), ("AR2",), ("AR3",)]
    assert rows(artists.where("artist_id = 'AR3'"), "location") == [("",)]
    assert rows(duplicate_keys(star.build_users(ev), "user_id"), "user_id", "n_rows") == [(1, 2)]
    assert rows(duplicate_keys(artists, "artist_id"), "artist_id", "n_rows", "n_variants") == [("AR1", 2, 2)]


def test_time_fields_do_not_depend_on_session_zone(spark):
    out = star.build_time(events_df(spark))
    assert rows(out) == [
        (1541289600000, 0, 4, 44, 11, 2018, 0),
        (1541289600999, 0, 4, 44, 11, 2018, 0),
        (1546214400000, 0, 31, 1, 12, 2018, 1),
        (1582977600000, 12, 29, 9, 2, 2020, 6),
        (1609459200000, 0, 1, 53, 1, 2021, 5),
        (1710037800000, 2, 10, 10, 3, 2024, 0),
    ]


def test_second_run_on_same_rows_appends_nothing(spark):
    ev, so = events_df(spark), songs_df(spark)
    fact = star.build_songplays(ev, so)
    assert star.build_songplays(ev, so, fact).count() == 0
    assert star.build_users(ev, star.build_users(ev)).count() == 0
    assert star.build_songs(so, star.build_songs(so)).count() == 0
    assert star.build_artists(so, star.build_artists(so)).count() == 0
    assert star.build_time(ev, star.build_time(ev)).count() == 0


def test_second_batch_appends_new_keys_only(spark):
    ev, so = events_df(spark), songs_df(spark)
    fact, users, times = star.build_songplays(ev, so), star.build_users(ev), star.build_time(ev)
    batch = events_df(spark, EVENTS + [E8])
    new_fact = star.build_songplays(batch, so, fact)
    assert rows(new_fact, "songplay_id", "user_id", "song_id") == [(4, 2, "SO1")]
    assert new_fact.columns == ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                                "session_id", "location", "user_agent"]
    assert rows(new_fact, "level", "session_id") == [("paid", "60")]
    assert star.build_users(batch, users).count() == 0
    assert rows(star.build_time(batch, times), "start_time") == [(1710037801000,)]


def test_not_in_semantics(spark):
    src = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    empty = spark.createDataFrame([], "k int")
    stored = spark.createDataFrame([(1,)], "k int")
    with_null = spark.createDataFrame([(1,), (None,)], "k int")
    assert rows(not_in(src, empty, "k")) == [(1,), (2,), (None,)]
    assert rows(not_in(src, stored, "k")) == [(2,)]
    assert not_in(src, with_null, "k").count() == 0


def test_fact_join_is_exact(spark):
    out = star.match_songs(events_df(spark), songs_df(spark))
    assert out.where(F.col("user_id") == 3).count() == 0
    assert out.where(F.col("session_id") == "21").count() == 0
    assert out.where(F.col("user_id") == 4).count() == 0
