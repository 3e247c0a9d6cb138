"""Structured Streaming jobs: visit ingest, trip changes with late visits,
report ingest with whole-run de-duplication, live report histograms and
estimates refreshed as reports arrive."""
