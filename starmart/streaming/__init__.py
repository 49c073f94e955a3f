"""Structured Streaming ingestion of newly landed log files."""

from starmart.streaming.follow import adverts_to_upgrades, listening_sessions

__all__ = [
    "adverts_to_upgrades",
    "listening_sessions",
]
