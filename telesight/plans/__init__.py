"""Reports, the gated report job and ready-made queries over a table folder."""
