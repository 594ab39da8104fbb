"""Distributed operators: lifecycle fold, keyed merges and table audits."""
