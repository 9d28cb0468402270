"""Summaries of the turnaround facts: by frequency, against targets and across tenants."""
