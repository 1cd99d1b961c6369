"""Structured Streaming forms of the outbox and of raw file ingest."""
