"""Engagement metrics for viewing activity, devices, titles and ad exposure."""
