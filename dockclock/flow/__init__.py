"""Operational metrics for file arrivals, backlog, movement and loads."""
