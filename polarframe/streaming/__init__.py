"""Streaming jobs over arriving files, with checkpointed progress."""
