"""Structured Streaming jobs for the live feed and incoming files. Each job resumes from its checkpoint."""
