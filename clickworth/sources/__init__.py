"""Readers and writers: event logs, held-out labels and submission files."""

from clickworth.sources.events import (
    LABEL_SCHEMA,
    TEST_EVENT_SCHEMA,
    TRAIN_EVENT_SCHEMA,
    EventTables,
    read_event_csv,
    read_event_log,
    read_labels,
)

__all__ = [
    "LABEL_SCHEMA",
    "TEST_EVENT_SCHEMA",
    "TRAIN_EVENT_SCHEMA",
    "EventTables",
    "read_event_csv",
    "read_event_log",
    "read_labels",
]
