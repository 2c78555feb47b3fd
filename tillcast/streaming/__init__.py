"""Structured Streaming jobs: the raw feeds read as streams, with checkpointed progress and
sinks that a restarted query rewrites to the same content (no loss, no double counting)."""
