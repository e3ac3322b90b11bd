"""Table-level operators: pure DataFrame-to-DataFrame transformations."""
