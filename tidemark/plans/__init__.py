"""Jobs that write: backfill, incremental sync with staged recovery, compaction, merges."""
