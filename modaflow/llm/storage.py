"""Intermediate tables in the folder that all executors share."""
from modaflow.sources.sinks import stored

__all__ = ["stored"]
