"""Structured Streaming jobs that update warehouse tables as transactions arrive."""
