"""Structured Streaming jobs that keep warehouse tables current as inputs land."""
