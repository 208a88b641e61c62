"""Member, sponsor and time-series analytics on the current and history tables."""
