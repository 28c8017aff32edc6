"""Spark SQL expressions shared by all jobs. Each helper returns a SQL string for `expr` or `selectExpr`."""
