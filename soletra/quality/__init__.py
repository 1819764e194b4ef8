"""Data quality checks, auditable validation reports and the quality gate for published tables."""
