"""The jobs as Structured Streaming queries with checkpointed state."""
