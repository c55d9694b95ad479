"""Column expressions. All are native Spark expressions; none triggers a job."""
