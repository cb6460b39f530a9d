"""Database constraint checks implemented as Spark jobs, and query result comparison."""
