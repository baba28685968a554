"""Declarative table specs: columns, types, size limits, required columns and layout.

One spec per table drives casting, size and NOT NULL checks, DDL and the stored layout.
Bare text columns get a 256-byte limit; ``numeric`` without precision is ``decimal(18,0)``
so epoch milliseconds fit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructField, StructType, _parse_datatype_string

DEFAULT_TEXT_BYTES = 256


@dataclass(frozen=True)
class Col:
    name: str
    dtype: str
    max_bytes: int | None = None
    required: bool = False

    @property
    def is_text(self) -> bool:
        return self.dtype == "string"

    @property
    def is_decimal(self) -> bool:
        return self.dtype.startswith("decimal")

    @property
    def is_integral(self) -> bool:
        return self.dtype in ("int", "bigint")

    @property
    def decimal_digits(self) -> tuple[int, int]:
        p, s = self.dtype[len("decimal(") : -1].split(",")
        return int(p), int(s)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    sort_key: str | None = None
    bucket_key: str | None = None
    replicated: bool = False
    generated: tuple[str, ...] = field(default_factory=tuple)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def loaded_columns(self) -> tuple[Col, ...]:
        return tuple(c for c in self.columns if c.name not in self.generated)

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(c.name, _parse_datatype_string(c.dtype), True) for c in self.columns]
        )

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.dtype}" for c in self.columns)


def _text(name: str, limit: int = DEFAULT_TEXT_BYTES, required: bool = False) -> Col:
    return Col(name, "string", limit, required)


STAGING_EVENTS = TableSpec(
    "staging_events",
    (
        Col("event_id", "bigint"),
        _text("artist"),
        _text("auth"),
        _text("firstName"),
        _text("gender", 1),
        Col("itemInSession", "int"),
        _text("lastName"),
        Col("length", "decimal(18,5)"),
        _text("level", 4),
        _text("location"),
        _text("method", 7),
        _text("page"),
        Col("registration", "decimal(18,0)"),
        Col("sessionId", "int"),
        _text("song"),
        Col("status", "int"),
        Col("ts", "bigint"),
        _text("userAgent"),
        Col("userId", "int"),
    ),
    generated=("event_id",),
)

STAGING_SONGS = TableSpec(
    "staging_songs",
    (
        Col("src_file", "string"),
        Col("num_songs", "int"),
        _text("artist_id"),
        Col("artist_latitude", "decimal(9,5)"),
        Col("artist_longitude", "decimal(9,5)"),
        _text("artist_location", 500),
        _text("artist_name", 500),
        _text("song_id"),
        _text("title", 500),
        Col("duration", "decimal(18,5)"),
        Col("year", "int"),
    ),
    generated=("src_file",),
)

USERS = TableSpec(
    "users",
    (
        Col("user_id", "int", required=True),
        _text("first_name"),
        _text("last_name"),
        _text("gender", 1),
        _text("level", 4),
    ),
    sort_key="user_id",
    replicated=True,
)

SONGS = TableSpec(
    "songs",
    (
        _text("song_id", required=True),
        _text("title", 500, required=True),
        _text("artist_id", required=True),
        Col("year", "int"),
        Col("duration", "decimal(18,5)", required=True),
    ),
    sort_key="song_id",
    bucket_key="song_id",
)

ARTISTS = TableSpec(
    "artists",
    (
        _text("artist_id", required=True),
        _text("name", 500),
        _text("location", 500),
        Col("latitude", "decimal(9,5)"),
        Col("longitude", "decimal(9,5)"),
    ),
    sort_key="artist_id",
    replicated=True,
)

TIME = TableSpec(
    "time",
    (
        Col("start_time", "timestamp_ntz", required=True),
        Col("hour", "int"),
        Col("day", "int"),
        Col("week", "int"),
        Col("month", "int"),
        Col("year", "int"),
        _text("weekday"),
    ),
    sort_key="start_time",
    replicated=True,
)

SONGPLAYS = TableSpec(
    "songplays",
    (
        Col("songplay_id", "bigint", required=True),
        Col("start_time", "timestamp_ntz", required=True),
        Col("user_id", "int", required=True),
        _text("level", 4),
        _text("song_id"),
        _text("artist_id"),
        Col("session_id", "int"),
        _text("location"),
        _text("user_agent"),
    ),
    sort_key="songplay_id",
    bucket_key="song_id",
    generated=("songplay_id",),
)

STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = (STAGING_EVENTS, STAGING_SONGS) + STAR_TABLES
