"""Plan history, the upgrade lifecycle and conversion from Free to Premium."""
