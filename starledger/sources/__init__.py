"""Table I/O: raw sources, extracts, the landing zone and stored tables."""
