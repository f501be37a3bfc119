"""Jobs that modify stored tables: backfill planning, loading, publishing, model builds and exports."""
