"""Readers of the raw extracts and writers of warehouse tables."""

from aeroledger.sources.raw import (
    RAW_SCHEMAS,
    read_delimited,
    read_raw,
    read_registry_text,
    read_with_error_budget,
)
from aeroledger.sources.sinks import (
    RejectBudgetExceeded,
    freeze,
    is_folder,
    new_run_dir,
    overwrite_partitions,
    replace_table,
    table_exists,
    work_dir,
)

__all__ = [
    "RAW_SCHEMAS",
    "RejectBudgetExceeded",
    "freeze",
    "is_folder",
    "new_run_dir",
    "overwrite_partitions",
    "read_delimited",
    "read_raw",
    "read_registry_text",
    "read_with_error_budget",
    "replace_table",
    "table_exists",
    "work_dir",
]
