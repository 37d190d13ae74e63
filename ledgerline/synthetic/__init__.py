"""Synthetic marketplace data at any scale, for running the jobs without real purchase data.

Each random value is a hash of a seed and an ID, so a seed produces the same rows on any cluster.
"""
