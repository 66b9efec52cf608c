"""Structured Streaming ingestion of sheet rows and reports kept current from the stream."""
