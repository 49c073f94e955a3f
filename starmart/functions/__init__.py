"""Column expressions. All are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM."""

from starmart.functions.events import (
    is_play,
    plays,
    user_id_int,
    non_empty_user,
    EVENT_ORDER,
)
from starmart.functions.keys import md5_bucket, session_second_key, session_start_key
from starmart.functions.paths import file_date, is_visible_path
from starmart.functions.time import (
    calendar_parts,
    epoch_ms_to_timestamp,
    epoch_ms_to_whole_second,
    utc_date,
    weekday,
)

__all__ = [
    "EVENT_ORDER",
    "calendar_parts",
    "epoch_ms_to_timestamp",
    "epoch_ms_to_whole_second",
    "file_date",
    "is_play",
    "is_visible_path",
    "md5_bucket",
    "non_empty_user",
    "plays",
    "session_second_key",
    "session_start_key",
    "user_id_int",
    "utc_date",
    "weekday",
]
