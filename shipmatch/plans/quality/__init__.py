"""Data quality checks on a run's input orders, exports and match keys."""
