"""End-to-end jobs: dimension maintenance, fact loads, incremental refresh and reports."""
