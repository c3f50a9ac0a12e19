"""Incremental and streaming versions of ingest, outcome merge and scoring.

Each writer is idempotent per batch, so a restarted run repeats nothing:
foreachBatch writers overwrite the folder of their batch id, file sinks use
Spark's own commit log, and the windowed ingest commits a marker per window.
"""
