"""DataFrame operators: validation, staging, marts, summaries, checks and reports."""
