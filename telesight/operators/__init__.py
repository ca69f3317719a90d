"""Relational operators: joins, grouped aggregates, ranking, filters and sketches."""
