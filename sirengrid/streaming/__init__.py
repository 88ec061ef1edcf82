"""Structured Streaming jobs that incrementally update tables as export files arrive.

Rerunning a job with the same `out_dir` resumes it. Rows may arrive months late and must still be
processed, so no watermark is used: each job persists its state in its own tables.
"""
