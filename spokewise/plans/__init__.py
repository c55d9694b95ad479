"""Batch jobs and reports that take DataFrames and output directories as arguments."""
