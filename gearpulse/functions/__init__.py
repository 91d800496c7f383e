"""Native Spark SQL column expressions that are independent of the session time zone."""
