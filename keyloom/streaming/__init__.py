"""Structured Streaming jobs that keep keyed tables up to date. Each job resumes from its checkpoint folder."""
