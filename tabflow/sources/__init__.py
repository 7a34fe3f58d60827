"""Batch file readers and writers, and the declared schemas of the input tables.

Stream readers live in :mod:`tabflow.streaming.sources`.
"""
