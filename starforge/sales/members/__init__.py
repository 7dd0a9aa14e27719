"""Load individual dimensions and audit their incoming records."""
