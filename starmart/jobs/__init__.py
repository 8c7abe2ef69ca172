"""Batch jobs that read from the given locations, apply the plans and write the results."""
