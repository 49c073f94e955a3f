"""Small hand-built inputs for the edge-case tests.  All names, ids and texts are made up
for the tests."""

from __future__ import annotations

import json

from starmart.schema import LOG_EVENT, LOG_FIELDS, SONG_RECORD

EVENT_DEFAULTS = {
    "source_path": "log_data/2018/11/2018-11-01-events-00.json",
    "artist": None,
    "auth": "Logged In",
    "firstName": "Ann",
    "gender": "F",
    "itemInSession": 0,
    "lastName": "Lee",
    "length": None,
    "level": "free",
    "location": "Town, ST",
    "method": "PUT",
    "page": "NextSong",
    "registration": 1.5e12,
    "sessionId": 1,
    "song": None,
    "status": 200,
    "ts": 1541106106796,
    "userAgent": "agent",
    "userId": "7",
}

SONG_DEFAULTS = {
    "source_path": "song_data/A/A/A/TRA.json",
    "num_songs": 1,
    "artist_id": "AR1",
    "artist_latitude": None,
    "artist_longitude": None,
    "artist_location": "",
    "artist_name": "Band",
    "song_id": "SO1",
    "title": "Tune",
    "duration": 200.0,
    "year": 0,
}


def events(spark, *rows: dict):
    data = [tuple({**EVENT_DEFAULTS, **r}[f.name] for f in LOG_EVENT.fields) for r in rows]
    return spark.createDataFrame(data, LOG_EVENT)


def songs(spark, *rows: dict):
    data = [tuple({**SONG_DEFAULTS, **r}[f.name] for f in SONG_RECORD.fields) for r in rows]
    return spark.createDataFrame(data, SONG_RECORD)


def line(**changes) -> str:
    """A made-up raw JSON line of one event."""
    event = {name: EVENT_DEFAULTS[name] for name, _ in LOG_FIELDS}
    return json.dumps({**event, **changes})
