"""Incremental and streaming jobs: edge ingest, streaming counts, refreshed PageRank."""
