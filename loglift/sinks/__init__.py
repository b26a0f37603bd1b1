"""Writes into catalog tables: append, replace, repair partitions, rerunnable loads."""

from loglift.sinks.tables import (
    append_table,
    drop_partitions,
    ensure_table,
    overwrite_table,
    repair_partitions,
    replace_loads,
    replace_table,
)

__all__ = ["append_table", "drop_partitions", "ensure_table", "overwrite_table", "repair_partitions",
           "replace_loads", "replace_table"]
