"""Structured Streaming over log directories and the restartable task-event ingest."""
