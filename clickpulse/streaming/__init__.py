"""Structured Streaming jobs: per-batch counts, running counts, new versus
existing users, daily views, cohort sets and the end-to-end tracking job."""
