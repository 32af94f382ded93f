"""Batch jobs that update warehouse tables, each in a single atomic step."""
