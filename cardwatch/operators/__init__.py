"""Reusable DataFrame operators: temporal joins, skew-safe sequences, SCD2."""
