"""Structured Streaming jobs that incrementally update stored tables.

Providers revise data that is decades old, so no job sets a watermark or drops late data.
"""
