"""End-to-end jobs: warehouse builds, ordered delta merges and the query jobs."""
