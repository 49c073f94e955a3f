"""Readers of the raw inputs and writers of stored tables."""

from starmart.sources.tables import read_input
from starmart.sources.songs import read_song_json_tree, song_records, stage_song_files
from starmart.sources.logs import (
    log_events,
    log_month,
    read_log_json,
    stage_log_events,
    typed_events,
)
from starmart.sources.sinks import (
    create_tables,
    reset_tables,
    sql_over_views,
    write_bucketed,
    write_parquet,
    write_partitioned,
)

__all__ = [
    "create_tables",
    "log_events",
    "log_month",
    "read_input",
    "read_log_json",
    "read_song_json_tree",
    "reset_tables",
    "song_records",
    "sql_over_views",
    "stage_log_events",
    "stage_song_files",
    "typed_events",
    "write_bucketed",
    "write_parquet",
    "write_partitioned",
]
