"""Structured Streaming jobs: ingest delivered report records, score arriving
reports with the saved model, and keep evaluation metrics current.

Each job writes to a table and keeps its progress in a checkpoint folder, so
a stopped job resumes where it stopped and never writes a row twice.
"""
