"""Structured Streaming jobs: enrichment fan-out, dedupe, counts, publishing."""
