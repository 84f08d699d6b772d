"""Column-level building blocks: keyed hashing, array helpers and JSON parsing."""
