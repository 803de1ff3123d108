"""Structured Streaming equivalents of the batch pipelines.

Samples may arrive days late, duplicated and out of order, and must still be counted exactly once, so watermarks are
not used. Instead, state is kept small: samples are buffered only while pending, then tracked with one bit each.
"""
