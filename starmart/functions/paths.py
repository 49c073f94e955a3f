"""Predicates and values derived from input file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_visible_path(c="source_path") -> Column:
    """True when no folder or file name in the path starts with '.' or '_'.

    Spark's file listing skips such names (notebook checkpoint folders, ``_SUCCESS``
    markers); records that carry their path are filtered the same way.
    """
    return ~_col(c).rlike("(^|/)[._]")


def path_below(c, folder: str) -> Column:
    """The part of a file's URI below a folder, decoded; ``folder`` is the folder's raw URI path."""
    start = F.instr(_col(c), folder) + len(folder) + 1
    return F.url_decode(F.replace(F.substring(_col(c), start, F.length(_col(c))), F.lit("+"), F.lit("%2B")))


def file_date(c="source_path") -> Column:
    """The ``YYYY-MM-DD`` date in the file name of a daily event file."""
    name = F.substring_index(_col(c), "/", -1)
    return F.to_date(F.regexp_substr(name, F.lit(r"\d{4}-\d{2}-\d{2}")), "yyyy-MM-dd")
