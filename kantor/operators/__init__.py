"""Table operators: reusable DataFrame-to-DataFrame building blocks."""
