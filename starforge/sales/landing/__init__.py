"""Ingest the sales sources into the raw layer and inspect the incoming data."""
