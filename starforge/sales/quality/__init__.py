"""Data quality checks that catch issues in the sales sources before the warehouse load."""
