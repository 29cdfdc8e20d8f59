"""End-to-end jobs, and one function per query taking (spark, data_dir)."""
