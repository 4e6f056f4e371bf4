"""Runnable jobs. Each takes a Spark session and the folder holding the service's tables
and returns the job's result as a DataFrame (jobs with side effects write them first)."""
