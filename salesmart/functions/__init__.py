"""Column expressions shared by the jobs (dates, exact decimals, metrics)."""
