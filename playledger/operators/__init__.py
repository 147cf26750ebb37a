"""General-purpose DataFrame operators used by the reports and jobs."""
