"""Column functions that use only Spark built-ins and never fail on bad input, even in ANSI mode."""
