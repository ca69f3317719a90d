"""Continuous versions of the ingest, the sales checks and the leader reports."""
