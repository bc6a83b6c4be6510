"""Structured Streaming jobs that read Parquet files from an inbox directory.

Each job processes all available data and then stops, so it can be run by any scheduler. Its checkpoint is
stored alongside its output, so the next run resumes where the previous one stopped, even after a failure.
"""
