"""Structured Streaming versions of the jobs, checkpointed so that they resume after a restart."""
