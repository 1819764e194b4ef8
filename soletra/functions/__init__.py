"""Scalar expression helpers. Unless noted, each takes and returns a Spark SQL expression string."""
