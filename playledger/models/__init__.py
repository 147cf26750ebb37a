"""Models trained on the event log with Spark ML and Spark SQL."""
