"""Client table jobs: merges of prepared batches and the raw change feed, and related reports."""
