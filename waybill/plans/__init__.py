"""Jobs and queries: operators composed over stored tables."""
