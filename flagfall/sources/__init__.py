"""Readers and writers for input tables, the monthly archive, CSV reports and scratch storage."""
