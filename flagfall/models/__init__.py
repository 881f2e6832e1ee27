"""Statistical and machine learning models, each with a `run_...(spark, data_dir)` entry point."""
