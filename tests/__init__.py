"""Tests for the flagfall library."""
