"""Models trained on the logs to plan load windows and fill gaps in the catalog."""
