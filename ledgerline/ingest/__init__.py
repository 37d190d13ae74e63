"""CSV ingestion and export of events: loads with a quarantine, file-level validation, exports."""
