"""Structured Streaming jobs: checkpointed, exactly-once, restartable."""
