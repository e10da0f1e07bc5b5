"""Experiment tracking: runs and models stored as Spark tables, and reporting queries over them."""
