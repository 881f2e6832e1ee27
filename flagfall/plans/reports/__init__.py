"""Recurring reports on speed choice, blunders and accuracy, and their maintenance jobs."""
