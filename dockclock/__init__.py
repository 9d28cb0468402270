"""File-ingestion turnaround analytics on Spark: measure the time from file arrival to load."""

from dockclock.config import Period, Rules, Settings
from dockclock.session import build_session
from dockclock.sources.store import Store
from dockclock.sources.tables import Tables

__all__ = ["Period", "Rules", "Settings", "Store", "Tables", "build_session"]
