"""Declared schemas, readers and generated lab tables."""

from bulkops.sources.readers import read_declared, read_export, scan_range
from bulkops.sources.schemas import SCHEMAS

__all__ = ["SCHEMAS", "read_declared", "read_export", "scan_range"]
