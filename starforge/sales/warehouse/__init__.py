"""Sales warehouse jobs: gold stage loads, full refreshes and failure recovery."""
