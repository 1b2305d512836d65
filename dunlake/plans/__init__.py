"""Jobs that write to the data lake: ingestion, refreshes, incremental merges and publishing."""
