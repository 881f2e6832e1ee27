"""Player jobs. Names are compared in lowercase, and games may be heavily skewed to one account."""
