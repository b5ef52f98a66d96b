"""Batch jobs that apply operators to lake tables. Each job is safe to rerun."""
