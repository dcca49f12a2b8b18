"""Structured Streaming forms of the jobs: file sources, checkpointed state, idempotent sinks."""
