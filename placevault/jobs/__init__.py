"""Batch jobs. Each job takes its inputs and output locations and reports its results."""
