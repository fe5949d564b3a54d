"""Composite jobs: sync passes and ready-to-run queries over a folder of extracts."""
