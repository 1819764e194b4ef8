"""Batch jobs that build, repair, export and serve the Bronze, Silver and Gold layers."""
