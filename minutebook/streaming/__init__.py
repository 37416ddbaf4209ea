"""Structured Streaming: exports picked up as they land, applied one snapshot
at a time with checkpointed progress."""
