"""Exact and approximate reports for internal use. These are not differentially private."""
