"""Structured Streaming pipelines that update tables exactly once, regardless of arrival order.

Rows can arrive days late and must still be processed, so nothing is dropped by a watermark.
Unbounded state is stored in tables rather than in executor memory.
"""
