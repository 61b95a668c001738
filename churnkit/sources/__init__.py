"""Readers and writers: the project's tables, JSON logs and the landing feed."""

from churnkit.sources.tables import (
    EVENT_LINES_SCHEMA,
    LOG_SCHEMA,
    read_events,
    read_table,
    write_features,
)

__all__ = ["EVENT_LINES_SCHEMA", "LOG_SCHEMA", "read_events", "read_table", "write_features"]
