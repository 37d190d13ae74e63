"""Structured Streaming jobs that keep tables up to date as files land.

The jobs do not use watermarks, because corrections can arrive months late and must still be
applied. Results are independent of batch sizes and restarts.
"""
