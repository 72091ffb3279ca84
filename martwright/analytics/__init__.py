"""Data quality checks, data marts and predictive models for the marketplace tables."""
