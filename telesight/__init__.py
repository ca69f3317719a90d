"""Checks and management reports for telesales staff and sales tables, on Spark."""
