"""Operators for preparing text corpora: de-duplication, filtering, masking, tokenising, sharding."""
