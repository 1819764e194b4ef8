"""Descriptive analysis of the integrated table and the event feed."""
