"""Deterministic assignment, sampling, imputation and masking for warehouse tables."""
