"""Structured Streaming jobs over the append-only feed of rows inserted into the order fact."""
from modaflow.streaming.inserts import (
    INSERT_SCHEMA,
    audit_batch,
    read_insert_stream,
    read_stream,
    run_insert_audit_log,
    run_inserts_per_order,
)

__all__ = ["INSERT_SCHEMA", "audit_batch", "read_insert_stream", "read_stream", "run_insert_audit_log",
           "run_inserts_per_order"]
