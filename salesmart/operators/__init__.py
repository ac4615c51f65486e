"""Reusable relational steps the jobs are composed from."""
