"""Jobs for the ingest, silver and gold stages, which exchange data through storage."""
