"""Batch jobs that build, check and maintain the bar store."""
