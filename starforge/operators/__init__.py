"""DataFrame-to-DataFrame operators that work for any star schema."""
