"""Structured Streaming jobs that update tables from incoming files.

Late data is always accepted, so these jobs use no watermark. Their results do not depend on
arrival order, batching or restarts.
"""
