"""Readers and writers of landed inputs, hand-over files and warehouse tables."""
