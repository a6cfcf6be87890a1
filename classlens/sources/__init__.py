"""Source tables, their declared schemas, and the daily stats table."""
