"""Holdings derived from trades: positions, valuations, gains and returns."""
