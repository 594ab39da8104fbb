"""Query plans: monitoring reports, analytics over stored tables, and load jobs."""
