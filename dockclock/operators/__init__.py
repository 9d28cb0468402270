"""DataFrame operators and supporting joins that transform the logs into turnaround facts."""
