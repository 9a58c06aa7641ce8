"""Structured Streaming jobs: landed-file ingest with quarantine and de-duplication, and live
counters kept in checkpointed state."""
