"""Batch jobs that take DataFrames and publish tables to an output folder."""
