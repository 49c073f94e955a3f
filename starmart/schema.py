"""Declared schemas of the raw inputs, the staging tables and the star tables.

Raw inputs are read with these schemas rather than inferred ones: inference costs a full
scan, types a column of only nulls as text, and turns a value of the wrong JSON type into a
silent null.  Star-table specs carry the constraints a database would enforce (required
columns, primary keys, references, text widths); Parquet tables enforce none of them, so
``operators.quality`` reports them instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# One song metadata record, as stored in a song file, plus the file it came from.
SONG_RECORD = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("num_songs", T.IntegerType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("artist_latitude", T.DoubleType()),
        T.StructField("artist_longitude", T.DoubleType()),
        T.StructField("artist_location", T.StringType()),
        T.StructField("artist_name", T.StringType()),
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
    ]
)

# The 18 fields of a listening event, in the order the event files write them; this order
# is also the field-path order of positional staging.
LOG_FIELDS: list[tuple[str, T.DataType]] = [
    ("artist", T.StringType()),
    ("auth", T.StringType()),
    ("firstName", T.StringType()),
    ("gender", T.StringType()),
    ("itemInSession", T.IntegerType()),
    ("lastName", T.StringType()),
    ("length", T.DoubleType()),
    ("level", T.StringType()),
    ("location", T.StringType()),
    ("method", T.StringType()),
    ("page", T.StringType()),
    ("registration", T.DoubleType()),
    ("sessionId", T.LongType()),
    ("song", T.StringType()),
    ("status", T.IntegerType()),
    ("ts", T.LongType()),
    ("userAgent", T.StringType()),
    ("userId", T.StringType()),
]

LOG_EVENT = T.StructType(
    [T.StructField("source_path", T.StringType())]
    + [T.StructField(name, dtype) for name, dtype in LOG_FIELDS]
)

# Event columns without the file name: two rows equal on these are the same event.
EVENT_COLUMNS = [name for name, _ in LOG_FIELDS]

LOG_LINE = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

STORED_USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("level", T.StringType()),
    ]
)

STORED_SONGS = T.StructType(
    [
        T.StructField("song_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("duration", T.DoubleType()),
    ]
)

INPUT_SCHEMAS = {
    "song_data": SONG_RECORD,
    "log_data": LOG_EVENT,
    "log_lines": LOG_LINE,
    "stored_users": STORED_USERS,
    "stored_songs": STORED_SONGS,
}


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A star table: typed columns, primary key, references and text width."""

    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = ()
    references: dict[str, tuple[str, str]] = field(default_factory=dict)
    text_width: int = 256
    partitioned_by: tuple[str, ...] = ()

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.dtype, True) for c in self.columns]
        )

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def text_columns(self) -> list[str]:
        return [c.name for c in self.columns if isinstance(c.dtype, T.StringType)]

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.dtype.simpleString()}" for c in self.columns)


_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
_TS = T.TimestampNTZType()

SONGS = TableSpec(
    "songs",
    (
        Column("song_id", _S, True),
        Column("title", _S, True),
        Column("artist_id", _S, True),
        Column("year", _I),
        Column("duration", _D, True),
    ),
    primary_key=("song_id",),
)
ARTISTS = TableSpec(
    "artists",
    (
        Column("artist_id", _S, True),
        Column("artist_name", _S, True),
        Column("artist_location", _S),
        Column("artist_latitude", _D),
        Column("artist_longitude", _D),
    ),
    primary_key=("artist_id",),
)
USERS = TableSpec(
    "users",
    (
        Column("user_id", _I, True),
        Column("first_name", _S, True),
        Column("last_name", _S, True),
        Column("gender", _S),
        Column("level", _S),
    ),
    primary_key=("user_id",),
)
TIME = TableSpec(
    "time",
    (
        Column("start_time", _TS, True),
        Column("hour", _I),
        Column("day", _I),
        Column("week", _I),
        Column("month", _I),
        Column("year", _I),
        Column("weekday", _I),
    ),
    primary_key=("start_time",),
)
SONGPLAYS = TableSpec(
    "songplays",
    (
        Column("songplay_id", _L, True),
        Column("start_time", _TS),
        Column("user_id", _I, True),
        Column("level", _S),
        Column("song_id", _S),
        Column("artist_id", _S),
        Column("session_id", _L),
        Column("location", _S),
        Column("user_agent", _S),
    ),
    primary_key=("songplay_id",),
    references={
        "song_id": ("songs", "song_id"),
        "artist_id": ("artists", "artist_id"),
        "user_id": ("users", "user_id"),
        "start_time": ("time", "start_time"),
    },
)

# Events as the hourly load stages them: column names of the events in lower case, whole-number
# lengths and registration times.
_W = T.DecimalType(18, 0)
STAGED_EVENTS = TableSpec(
    "staged_events",
    tuple(
        Column(name.lower(), {"length": _W, "registration": _W, "userId": _I}.get(name, dtype))
        for name, dtype in LOG_FIELDS
    ),
)

# Fact first, then dimensions: the order in which a not-empty gate reports failures.
STAR_TABLES: dict[str, TableSpec] = {
    "songplays": SONGPLAYS,
    "users": USERS,
    "songs": SONGS,
    "artists": ARTISTS,
    "time": TIME,
}
