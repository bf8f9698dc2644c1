"""Structured Streaming jobs. Each resumes after a restart and ignores replayed batches."""
