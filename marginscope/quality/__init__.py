"""Rule-based data quality checks, scoring, and a pre-write quality gate."""
