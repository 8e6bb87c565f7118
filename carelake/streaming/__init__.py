"""Structured Streaming jobs.

Each job reads a file source with an explicit schema, keeps its progress
and aggregation state in a checkpoint, and writes each micro-batch through
`foreachBatch` into its own `batch=<id>` folder.  A micro-batch replayed
after a failure overwrites its own folder, so restarts never double count.
"""
