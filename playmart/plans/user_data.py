"""Everything stored about one user, read from a small part of each table.

A table's rows lie in numbered parts by a hash of their user, and in each file by user. A lookup
opens the files of one part only, and skips row groups there whose users don't include the wanted one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.timefns import millis_to_ntz
from playmart.plans.warehouse import Warehouse

PARTS = 64
#: Files over which a part is spread, so that no task writes all rows of a very busy user.
FILES_PER_PART = 4

RECORD = {
    "at": "timestamp_ntz", "session_id": "bigint", "item_in_session": "bigint", "page": "string", "auth": "string", "method": "string",
    "status": "bigint", "artist": "string", "song": "string", "length": "double", "song_id": "string", "artist_id": "string",
    "level": "string", "location": "string", "user_agent": "string", "first_name": "string", "last_name": "string", "gender": "string",
    "registration": "double",
}
#: Stored tables with their user column and the columns that are named differently in a record.
HELD = {
    "listen_log": ("userId", {
        "at": millis_to_ntz, "session_id": "sessionId", "item_in_session": "itemInSession", "user_agent": "userAgent",
        "first_name": "firstName", "last_name": "lastName",
    }),
    "songplays": ("user_id", {"at": "start_time"}),
    "users": ("user_id", {}),
}


def _part(user: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(user.cast("string")), F.lit(parts)).cast("int")


def store_by_user(wh: Warehouse, rows: DataFrame, name: str, parts: int = PARTS) -> None:
    """Stores a table of ``HELD`` so that ``records_of`` finds a user's rows quickly; all rows are kept."""
    user = HELD[name][0]
    spread = F.pmod(F.xxhash64(*rows.columns), F.lit(FILES_PER_PART))
    placed = rows.withColumn("user_part", _part(F.col(user), parts)).repartition("user_part", spread)
    placed.sortWithinPartitions("user_part", user).write.partitionBy("user_part").parquet(wh.path(name))


def stored_rows(wh: Warehouse, name: str, user_id: int, parts: int = PARTS) -> DataFrame:
    """A user's rows of one table; ``parts`` is what it was stored with."""
    user = HELD[name][0]
    rows = wh.read(name)
    wanted = F.lit(str(user_id)).cast(rows.schema[user].dataType)
    return rows.where((F.col("user_part") == _part(F.lit(str(user_id)), parts)) & (F.col(user) == wanted))


def records_of(wh: Warehouse, user_id: int, parts: int = PARTS) -> DataFrame:
    """A row for each stored row about the user, repeated ones too, with NULL where its table has no such column."""
    tables = []
    for name, (_, renamed) in HELD.items():
        rows = stored_rows(wh, name, user_id, parts)

        def value(column: str) -> Column:
            source = renamed.get(column, column)
            if callable(source):
                return source("ts")
            return F.col(source) if source in rows.columns else F.lit(None)

        tables.append(rows.select(F.lit(name).alias("table_name"), *[value(c).cast(t).alias(c) for c, t in RECORD.items()]))
    return reduce(DataFrame.unionByName, tables)
