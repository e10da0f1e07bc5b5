"""Structured Streaming jobs that incrementally update stored tables.

Rows can arrive weeks late and must never be dropped, which rules out watermarks. To avoid unbounded
executor state for every aircraft-day, each job merges every micro-batch into the affected date
partitions of its stored table. The batch ID is committed atomically with the data, so a batch
replayed after a restart is applied exactly once. Batch IDs come from the checkpoint, so always
keep or delete a job's tables and checkpoint together.

Every job takes streaming DataFrames and a directory for its tables and checkpoint, and returns the
started query. By default it processes all available data and stops; pass another `trigger`, such as
`{"processingTime": "10 minutes"}`, to keep it running.
"""
