"""Structured Streaming jobs over the measurement feed. Each job resumes from its checkpoint."""
