"""Structured Streaming jobs: incremental ingestion and folds of late
corrections into silver, gold and dimension tables."""
