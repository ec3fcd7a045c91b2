"""Transformations, load jobs and reports for the bronze, silver and gold layers."""
