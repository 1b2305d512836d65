"""Structured Streaming jobs that incrementally update Silver tables and KPIs as files arrive.

Extracts contain rows that are months late, undated or dated 2099, and none may be dropped. The jobs therefore
set no watermark and keep state on disk, in RocksDB or Parquet, where it can grow beyond executor memory.
"""
