"""Structured Streaming jobs that update tables incrementally as data arrives.

The jobs accept arbitrarily late data, so they use no watermarks, and their results don't depend on
arrival order or batching.
"""
