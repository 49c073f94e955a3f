"""A listener who is erased leaves no trace, and nobody else loses anything."""

from __future__ import annotations

import pytest

from conftest import bag, duck, root
from rows import events, songs
from starmart.plans import erasure
from starmart.plans.common import Inputs


class _Rows(Inputs):
    """Inputs from rows that a test made."""

    def __init__(self, spark, made_events, made_songs):
        super().__init__(spark, "")
        self.made = made_songs, made_events

    records = property(lambda self: self.made[0])
    events = property(lambda self: self.made[1])


LOG = [
    {"userId": "7", "ts": 1000, "song": "Tune", "artist": "Band", "length": 200.0},
    {"userId": "07", "ts": 2000},
    {"userId": "7", "ts": 3000, "page": "Home"},
    {"userId": "8", "ts": 1000},
    {"userId": "8", "ts": 4000},
    {"userId": "", "ts": 5000, "page": "Home"},
    {"userId": "x7", "ts": 6000},
]


def _tables(spark, path):
    names = ["staging_events", "songplays", "users", "songs", "artists", "time"]
    return {n: bag(spark.read.parquet(f"{path}/{n}").drop("songplay_id").collect()) for n in names}


def test_matches_reference_sql(spark):
    got = erasure.erase_listener(spark, root("odd"))
    assert bag(got.collect()) == bag(duck(root("odd")).execute(erasure.ERASE_LISTENER_SQL).fetchall())
