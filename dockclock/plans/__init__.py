"""Restartable jobs that compose the operators and keep stored tables up to date."""
