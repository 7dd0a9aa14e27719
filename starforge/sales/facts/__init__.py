"""Maintain the order fact table by date, audit its loads, and derive tables from it."""
