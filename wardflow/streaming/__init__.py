"""Structured Streaming jobs: continuous ingest, de-duplication, live worklist and edits."""
