"""Column expressions for paths, timestamps, wildcard patterns and report metrics."""
