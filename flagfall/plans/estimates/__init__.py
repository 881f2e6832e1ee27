"""Approximate metrics that accept a bounded error in exchange for far less shuffling or parsing."""
