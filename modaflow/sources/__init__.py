"""Scans with declared schemas, landing and staging folders, and warehouse sinks."""
from modaflow.sources.scans import (
    DOCUMENT_SCHEMA,
    PAGE_SCHEMA,
    RETRY_SCHEMA,
    read_table,
    NULL_TOKENS,
    null_tokens,
    scan_csv_strings,
    with_csv_order,
    scan_documents,
    scan_order_details,
    scan_order_pages,
    scan_pages,
    scan_order_retries,
    with_file_order,
    with_line_numbers,
)
from modaflow.sources.sinks import (
    append_table,
    checkpoint_root,
    land_json_blocks,
    materialize,
    read_json_blocks,
    replace_table,
    scan_table,
    stage_tables,
    warehouse_root,
)

__all__ = [
    "DOCUMENT_SCHEMA", "NULL_TOKENS", "null_tokens", "with_csv_order", "scan_table", "PAGE_SCHEMA", "RETRY_SCHEMA", "read_table", "scan_csv_strings",
    "scan_documents", "scan_order_details", "scan_order_pages", "scan_pages", "scan_order_retries",
    "with_file_order", "with_line_numbers", "append_table", "checkpoint_root",
    "land_json_blocks", "materialize", "read_json_blocks", "replace_table", "stage_tables", "warehouse_root",
]
