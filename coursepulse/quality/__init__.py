"""Read-only data quality audits for exports and stored tables."""
