"""Predicates and conversions on listening events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Page value of a song play; compared exactly, so case and white space matter.
PLAY_PAGE = "NextSong"

# Event order used wherever "first" and "last" matter.  Rows tying on all four are
# identical apart from nothing, so any order among them gives the same result.
EVENT_ORDER = ["ts", "sessionId", "itemInSession", "source_path"]


def is_play(page: str | Column = "page") -> Column:
    page = F.col(page) if isinstance(page, str) else page
    return page == F.lit(PLAY_PAGE)


def plays(events: DataFrame) -> DataFrame:
    """Events that are song plays; a null page is not a play."""
    return events.filter(is_play())


def user_id_int(c: str | Column = "userId") -> Column:
    """Text user id as an int when it is one or more ASCII digits within int range.

    The empty id of a logged-out event, anything with other characters and values beyond
    int range become null; the check comes before the cast, so nothing raises.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def non_empty_user(c: str | Column = "userId") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (c != F.lit(""))
