"""Detect and mask PII without labelled examples, using only Spark SQL on executors."""
