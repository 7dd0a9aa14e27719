"""Migrate text ledgers and query them for pending work."""
