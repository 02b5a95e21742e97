"""Structured Streaming jobs: incremental ingest of drops as they land,
notification rates, exact de-duplication of deliveries, and the live chain
from notifications to published tables.

Sources are append-only folders of Parquet files (one row per upload or per
notification, in arrival order), read with ``readStream``. Progress lives in
a checkpoint folder on shared storage; every sink is idempotent per batch, so
a restarted query resumes after its last finished batch and a replayed batch
changes nothing.
"""
