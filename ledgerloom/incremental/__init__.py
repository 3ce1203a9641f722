"""Incremental processing: apply new batches and change feeds to existing tables without a full rebuild."""
