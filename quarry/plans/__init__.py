"""Batch jobs over the workload tables. Every job takes (spark, data_dir)."""
