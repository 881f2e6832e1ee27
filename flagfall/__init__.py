"""Flagfall: Spark jobs that measure how clock time affects play in very large chess archives."""

__version__ = "0.1.0"
