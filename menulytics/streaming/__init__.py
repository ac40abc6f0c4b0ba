"""Structured Streaming jobs: ingest exports that arrive as streams and keep
results current, with checkpointed restarts."""
