"""Declarative data-quality rules, the standard suites and row-level listings."""
