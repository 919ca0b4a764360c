"""Structured Streaming versions of the batch jobs.

No query uses a watermark, because fixes can arrive months late and none may be dropped.
"""
