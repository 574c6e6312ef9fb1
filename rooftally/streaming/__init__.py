"""Structured Streaming jobs.

Each job reads new files from its event tables and checkpoints under ``output_dir``, so the next run with the same
directory resumes where the last one stopped. By default a job processes all available data and returns its output
table; with ``poll_seconds`` it keeps running. ``files_per_batch`` limits the size of a micro-batch.

Events can arrive or be redelivered weeks late, and none may be dropped or double-counted, which rules out
watermarks. Instead, seen ids are retained indefinitely for deduplication, in RocksDB state or in the target store.
"""
