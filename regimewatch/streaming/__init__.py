"""Structured Streaming jobs: ingest, score and store the sensor topics."""
