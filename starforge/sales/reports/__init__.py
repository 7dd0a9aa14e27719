"""Aggregate tables and reports on the sales data."""
