"""A star-schema warehouse on PySpark: staging, constraint-checked loads, cubes and reports."""
