"""Jobs that keep the current and history tables up to date."""
