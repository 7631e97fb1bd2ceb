"""Customer version history, point-in-time trade attribution and entity resolution."""
