"""Archive maintenance jobs: ingestion, validation, deduplication and game revisions."""
