"""Per-feed daily jobs, the feature table and the reports built on them."""
