"""Column-level building blocks: each returns a native Spark ``Column``."""
