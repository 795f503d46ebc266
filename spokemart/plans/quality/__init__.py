"""The pre-publication quality gate and reports for diagnosing data quality issues."""
