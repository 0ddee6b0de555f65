"""Jobs of (spark, source_dir): read the raw sources, run operators, write report tables."""
