"""Spark SQL expression builders. They take and return SQL strings, so the results can be used in any step."""
