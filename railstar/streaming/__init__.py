"""Structured Streaming jobs over a landing folder: file-arrival ingest
through all layers and running station-hour counts."""
