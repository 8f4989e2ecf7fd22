"""Readers for the raw tables and writers for the derived ones."""

from trendfold.sources.feed import (
    FEED_SCHEMA,
    load_panel,
    merge_records,
    quarantine,
    read_return_feed,
    returns,
    valid_records,
)
from trendfold.sources.dimension_tables import (
    check_unique_key,
    load_signal_sets,
    logistic_candidates,
    lstm_candidates,
    read_instruments,
    read_search_grid,
    read_signal_sets,
)
from trendfold.sources.tables import Workspace, shared_dir, write_table

__all__ = [
    "FEED_SCHEMA",
    "Workspace",
    "check_unique_key",
    "load_panel",
    "load_signal_sets",
    "logistic_candidates",
    "lstm_candidates",
    "merge_records",
    "quarantine",
    "read_instruments",
    "read_return_feed",
    "read_search_grid",
    "read_signal_sets",
    "returns",
    "shared_dir",
    "valid_records",
    "write_table",
]
