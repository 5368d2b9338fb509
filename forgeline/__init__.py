"""Repository-activity analytics on Spark: bronze loads, staging, a star schema and the jobs around it."""
