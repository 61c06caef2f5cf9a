"""Readers: batch scans with declared schemas, and streaming reads of feeds and topics."""

from reelsync.sources.readers import (
    import_csv, read_change_feed, read_table, read_topic, scan_documents, scan_json_documents,
    scan_json_field, scan_table, stream_files,
)

__all__ = [
    "import_csv", "read_change_feed", "read_table", "read_topic", "scan_documents",
    "scan_json_documents", "scan_json_field", "scan_table", "stream_files",
]
