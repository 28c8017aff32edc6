"""Data quality checks and audits for the feeds, the stored history and the load process."""
