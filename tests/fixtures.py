"""Small hand-written staging rows shared by the tests; every row is made up for the tests."""

from starload import schemas

SONG_COLUMNS = schemas.STAGING_SONGS.columns
EVENT_COLUMNS = schemas.STAGING_EVENTS.columns


def song(song_id, title, artist_id, artist_name, location, lat, lon, duration, year, num_songs=1):
    return (num_songs, artist_id, lat, lon, location, artist_name, song_id, title, duration, year)


SONGS = [
    song("SO1", "Tide", "AR1", "Nova", "Lisbon", 38.75, -9.125, 200.5, 2001),
    song("SO2", "Ember", "AR1", "Nova feat. Kit", "Lisbon", 38.75, -9.125, 180.25, 0),
    song("SO3", "Drift", "AR2", "Orbit", None, None, None, 240.0, 1999),
    song("SO3", "Drift", "AR2", "Orbit", None, None, None, 240.0, 1999),
    song("SO4", "Tide", "AR3", "Quill", "", None, None, 200.5, 2010),
]

NAMES = {1: ("Ada", "Lind", "F"), 2: ("Bo", "Marsh", "M"), 3: ("Cy", "Noor", "M"), 4: ("Di", "Oak", "F")}


def event(ts, user_id, level, session_id, page, song=None, artist=None, length=None, item=0):
    first, last, gender = NAMES.get(user_id, (None, None, None))
    return (
        artist, "Logged In", first, gender, item, last, length, level, "Town, ST", "PUT", page,
        "1540000000000", session_id, song, "200", ts, "agent/x", user_id,
    )


E1 = event(1541289600000, 1, "free", "10", "NextSong", "Tide", "Nova", 200.5)
E2 = event(1541289600999, 1, "paid", "10", "NextSong", "Ember", "Nova feat. Kit", 180.25, 1)
E3 = event(1546214400000, 2, "free", "20", "NextSong", "Drift", "Orbit", 240.0)
E4 = event(1582977600000, 2, "free", "21", "NextSong", "Tide", "Nova", 200.51)
E5 = event(1582977600000, 3, "paid", "30", "NextSong", "tide", "Nova", 200.5)
E6 = event(1609459200000, None, "free", "40", "Home")
E7 = event(1710037800000, 4, "free", "50", "Home", "Tide", "Nova", 200.5)
EVENTS = [E1, E2, E3, E4, E5, E6, E7]
E8 = event(1710037801000, 2, "paid", "60", "NextSong", "Tide", "Nova", 200.5)


def events_df(spark, rows=EVENTS):
    return spark.createDataFrame(rows, schemas.STAGING_EVENTS.schema)


def songs_df(spark, rows=SONGS):
    return spark.createDataFrame(rows, schemas.STAGING_SONGS.schema)


def with_changes(row, **changes):
    values = dict(zip(EVENT_COLUMNS, row))
    values.update(changes)
    return tuple(values[c] for c in EVENT_COLUMNS)


def _key(row):
    return tuple((v is None, "" if v is None else v) for v in row)


def sorted_rows(df, *cols):
    """Collected rows as tuples, sorted with NULLs last, for order-insensitive comparison."""
    picked = df.select(*cols) if cols else df
    return sorted((tuple(r) for r in picked.collect()), key=_key)
