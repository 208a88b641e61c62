"""Data quality checks and impact analysis to run before a delivery is applied."""
