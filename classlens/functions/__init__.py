"""Column helpers: report date ranges, local time and text matching."""
