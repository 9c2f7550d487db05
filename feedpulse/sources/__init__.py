"""Readers with declared schemas and partitioned table writers."""

from feedpulse.sources.logs import (
    CAMPAIGN_SCHEMA,
    EXPERIMENT_SCHEMA,
    FEED_SCHEMA,
    MESSAGE_SCHEMA,
    read_campaigns,
    read_experiments,
    read_feed,
    read_log,
    read_messages,
)
from feedpulse.sources.tables import overwrite_partitions

__all__ = [
    "CAMPAIGN_SCHEMA",
    "EXPERIMENT_SCHEMA",
    "FEED_SCHEMA",
    "MESSAGE_SCHEMA",
    "overwrite_partitions",
    "read_campaigns",
    "read_experiments",
    "read_feed",
    "read_log",
    "read_messages",
]
