"""Constraint checks, audits of the tracking data, and summaries for inspecting a load."""
