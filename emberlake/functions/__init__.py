"""Column expressions and SQL fragments. Nothing here runs a Spark job."""
