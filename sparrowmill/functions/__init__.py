"""Column expression helpers. These build columns from other columns and never trigger a Spark job."""
