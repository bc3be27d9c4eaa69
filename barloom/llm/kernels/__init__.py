"""Compute kernels that run inside Spark tasks on bounded batches of already partitioned and shuffled data."""
