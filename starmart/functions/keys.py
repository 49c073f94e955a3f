"""Hashed keys and hash buckets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.time import epoch_ms_to_whole_second


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def session_second_key(session_id, ts_ms) -> Column:
    """Hashed play key: lower-case hex MD5 of the session id in decimal followed directly
    by the whole-second UTC start time as ``yyyy-MM-dd HH:mm:ss``.

    ``concat`` is null when either part is null, and so is the key.
    """
    return session_start_key(session_id, epoch_ms_to_whole_second(ts_ms))


def session_start_key(session_id, start) -> Column:
    """The hashed play key from a session id and a whole-second ``TIMESTAMP_NTZ`` start.

    A whole-second TIMESTAMP_NTZ cast to text is exactly 'yyyy-MM-dd HH:mm:ss' and involves
    no time zone; date_format would shift local times that fall into a daylight-saving
    gap of the session time zone."""
    return F.md5(F.concat(_col(session_id).cast("string"), _col(start).cast("string")))


def row_hash(columns: Iterable[str], seed: int = 0) -> Column:
    """64-bit hash of several columns.  Hashes skip nulls, so which columns are null is hashed as well."""
    columns = list(columns)
    return F.xxhash64(F.lit(seed), *columns, *[F.isnull(c) for c in columns])


def md5_bucket(c, n: int) -> Column:
    """Bucket of a text value: the first 8 hex digits of its MD5 as an unsigned number,
    modulo ``n``.  Unlike Spark's internal hash, any engine can recompute it."""
    head = F.conv(F.substring(F.md5(_col(c)), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(n)).cast("int")
