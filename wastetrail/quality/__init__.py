"""Data quality checks for dropped, duplicated or anomalous rows and amounts."""
