"""Column expressions shared by all jobs: dates, casts, trip rules and aggregates."""
