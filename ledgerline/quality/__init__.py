"""Data quality rules, evaluation in a single scan per table, and result storage."""
