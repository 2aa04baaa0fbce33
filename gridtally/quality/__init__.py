"""Data quality checks for the models and audits of the raw tables."""
