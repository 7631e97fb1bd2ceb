"""What every job needs from the cluster: a session, a file system and shared scratch space."""
