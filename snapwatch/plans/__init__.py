"""End-to-end jobs: each is a chain of operators over the stored tables."""
