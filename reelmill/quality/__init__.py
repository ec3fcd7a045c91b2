"""Data quality checks: source file profiling, dropped-row reconciliation and gold validation."""
