"""Cross-row and cross-table data quality checks that complement the row-level validation rules."""
