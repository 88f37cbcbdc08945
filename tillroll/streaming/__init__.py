"""Structured Streaming jobs: continuous ingest, fact append, daily revenue and corrections.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes where it left
off. Sinks are either Spark's file sink (exactly-once through its commit log) or
``foreachBatch`` writers that overwrite a partition named by the batch id, so a batch
replayed after a failure replaces its own earlier output instead of adding to it.
"""
