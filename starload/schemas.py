"""Table specifications of the warehouse.

A ``TableSpec`` carries a table's typed schema, the columns that must not be
NULL, its declared (not enforced) primary key and an optional generated
identity column.  The seven specs below are the two staging tables, the
songplays fact and the users, songs, artists and time dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    key: str | None = None
    identity: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
}


def struct_type(spec: str) -> T.StructType:
    """Build a nullable StructType from ``"name type, ..."`` text."""
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


STAGING_EVENTS = TableSpec(
    "staging_events",
    struct_type(
        "artist string, auth string, first_name string, gender string, item_in_session int, "
        "last_name string, length double, level string, location string, method string, "
        "page string, registration string, session_id string, song string, status string, "
        "ts bigint, user_agent string, user_id int"
    ),
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    struct_type(
        "num_songs int, artist_id string, artist_latitude double, artist_longitude double, "
        "artist_location string, artist_name string, song_id string, title string, "
        "duration double, year int"
    ),
)

SONGPLAYS = TableSpec(
    "songplays",
    struct_type(
        "songplay_id bigint, start_time bigint, user_id int, level string, song_id string, "
        "artist_id string, session_id string, location string, user_agent string"
    ),
    required=("songplay_id", "user_id", "session_id"),
    key="songplay_id",
    identity="songplay_id",
)

USERS = TableSpec(
    "users",
    struct_type("user_id int, first_name string, last_name string, gender string, level string"),
    required=("user_id",),
    key="user_id",
)

SONGS = TableSpec(
    "songs",
    struct_type("song_id string, title string, artist_id string, year int, duration double"),
    required=("song_id",),
    key="song_id",
)

ARTISTS = TableSpec(
    "artists",
    struct_type("artist_id string, name string, location string, latitude double, longitude double"),
    required=("artist_id",),
    key="artist_id",
)

TIME = TableSpec(
    "time",
    struct_type("start_time bigint, hour int, day int, week int, month int, year int, weekday int"),
    required=("start_time",),
    key="start_time",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
SPECS = {spec.name: spec for spec in ALL_TABLES}

# Key names of the raw activity-log JSON, in staging_events column order
# (the mapping a JSONPaths file gives the event load).
LOG_JSON_KEYS = (
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userAgent", "userId",
)
LOG_JSON_PATHS = tuple(f"$['{key}']" for key in LOG_JSON_KEYS)

# Widest string, in UTF-8 bytes, that a staging column accepts.
MAX_STRING_BYTES = 256
# Bad song records the song load may skip before it fails.
SONG_ERROR_BUDGET = 250

# Side tables: lines and records that were set aside, with where and why.
EVENT_QUARANTINE = TableSpec(
    "staging_events_quarantine",
    struct_type("file_path string, line_no bigint, reason string, column_name string"),
)
SONG_REJECTS = TableSpec(
    "staging_songs_rejects",
    struct_type("file_path string, record_no int, reason string, column_name string, load_failed boolean"),
)
# Periods that users spent on one subscription level.
USER_LEVEL_HISTORY = TableSpec(
    "user_level_history",
    struct_type("user_id int, level string, valid_from bigint, valid_to bigint, is_current boolean"),
)
# Log files of each delivery, with a digest of their content; copies of other files are not staged.
DELIVERED_FILES = TableSpec(
    "delivered_files",
    struct_type("delivery string, file_path string, content_sha256 string, is_copy boolean"),
    required=("delivery", "file_path"),
)
# Deliveries that were loaded to the end.
DELIVERIES = TableSpec(
    "deliveries",
    struct_type(
        "delivery string, files_staged bigint, copies_skipped bigint, rows_staged bigint, lines_rejected bigint, songplays_appended bigint"
    ),
    required=("delivery",),
    key="delivery",
)
SIDE_TABLES = (EVENT_QUARANTINE, SONG_REJECTS, USER_LEVEL_HISTORY, DELIVERED_FILES, DELIVERIES)
