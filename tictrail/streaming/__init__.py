"""Structured Streaming versions of the cleaning, ingest and live aggregates.

Every query reads new files with a fixed schema, keeps its progress and
state in a checkpoint folder, and publishes its results as snapshots, so
a stopped job resumes where it left off without losing or repeating rows.
"""
