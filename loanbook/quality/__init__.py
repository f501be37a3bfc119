"""Column tests, load audits, data profiling, and quality gates that raise an error when a check fails."""
