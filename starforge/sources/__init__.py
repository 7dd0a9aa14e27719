"""Data sources: databases, paginated APIs, delimited files and table directories."""
