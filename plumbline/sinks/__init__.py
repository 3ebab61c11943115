"""Writers for date-partitioned, upsert, bucketed and append-only tables, exports and small files."""
