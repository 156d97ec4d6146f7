"""Small activity logs for tests; all events are made up."""

from __future__ import annotations

from starmart.plans.jobs import LOG_EVENT_SCHEMA

DEFAULTS = {
    "page": "NextSong", "userId": "7", "sessionId": 1, "itemInSession": 0, "level": "free", "firstName": "Ada", "lastName": "Lo", "gender": "F",
    "song": "Song", "artist": "Artist", "length": 100.5, "auth": "Logged In", "method": "PUT", "status": 200, "userAgent": "agent", "location": "A-B, XY",
}


def event(ts: int, **fields) -> dict:
    return DEFAULTS | {"ts": ts} | fields


def log_table(spark, events, file_name: str = "log_data/2018/11/a.json"):
    """The events as a log table; ``file_name`` may also be a field of an event."""
    rows = [[e.get(f) for f in LOG_EVENT_SCHEMA.names] + [e.get("file_name", file_name)] for e in events]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOG_EVENT_SCHEMA) + ", file_name string"
    return spark.createDataFrame(rows, schema)


def song_table(spark, songs):
    """A catalogue of (song_id, title, artist_name) with one artist per name."""
    rows = [(1, f"AR{name}", None, None, "", name, song_id, title, 100.5, 0, f"song_data/A/{song_id}.json") for song_id, title, name in songs]
    return spark.createDataFrame(
        rows,
        "num_songs long, artist_id string, artist_latitude double, artist_longitude double, artist_location string, artist_name string, "
        "song_id string, title string, duration double, year long, file_name string",
    )
