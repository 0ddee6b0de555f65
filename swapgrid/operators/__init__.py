"""Operators: one module per subject, each a lazy DataFrame-to-DataFrame function."""
