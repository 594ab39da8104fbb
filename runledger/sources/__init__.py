"""Readers and writers: stored metric tables, logs, landing files, metric log."""
