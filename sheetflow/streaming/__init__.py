"""Structured Streaming versions of the ingest, dedup, model and upsert jobs.

Every query keeps its progress in a checkpoint under the job's location, so
a restart resumes where it stopped: file sinks and commit records make the
output exactly-once. Unbounded deduplication and join state uses the RocksDB
state store, which keeps state on local disk instead of executor memory.
"""
