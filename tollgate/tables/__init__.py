"""Writers, table layouts and merges (insert-only, incremental upsert, backfill)."""
