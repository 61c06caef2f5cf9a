"""Writers: warehouse tables, views, topics and CSV exports."""

from reelsync.sinks.writers import (
    append_to_existing_table, create_table_as, ensure_partitioned_table, ensure_table, export_csv,
    external_table, keep_mapped, kept, overwrite_table, publish_table, replace_view, store_view,
    table_exists,
)

__all__ = [
    "append_to_existing_table", "create_table_as", "ensure_partitioned_table", "ensure_table", "export_csv",
    "external_table", "keep_mapped", "kept", "overwrite_table", "publish_table", "replace_view", "store_view",
    "table_exists",
]
