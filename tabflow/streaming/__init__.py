"""Structured Streaming jobs: readers, transforms and a runner that drives a query to
completion over the files present, with a checkpoint so a restart resumes exactly once."""
