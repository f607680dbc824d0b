"""Named queries and jobs over a folder of tables, each a function of (spark, base_dir)."""
