"""Reporting period, business rules and run settings."""

from __future__ import annotations

import calendar
import json
import tomllib
from dataclasses import asdict, dataclass, fields
from datetime import date, timedelta


@dataclass(frozen=True, order=True)
class Period:
    """A reporting period, normally one calendar month. Both bounds are inclusive."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"period ends on {self.last_day}, before its start {self.first_day}"
            )

    @classmethod
    def month_of(cls, day: date) -> Period:
        """Return the calendar month containing ``day``."""
        _, days_in_month = calendar.monthrange(day.year, day.month)
        return cls(day.replace(day=1), day.replace(day=days_in_month))

    @classmethod
    def month_before(cls, as_of: date) -> Period:
        """Return the last complete calendar month before ``as_of``."""
        return cls.month_of(as_of.replace(day=1) - timedelta(days=1))

    @property
    def day_after(self) -> date:
        """The exclusive end date of the period."""
        return self.last_day + timedelta(days=1)

    @property
    def n_days(self) -> int:
        """The number of days in the period."""
        return (self.day_after - self.first_day).days

    @property
    def label(self) -> str:
        """The display name of the period, such as ``January 2024``."""
        return f"{self.first_day:%B %Y}"

    def lookback(self, days: int) -> date:
        """Return the lookback start date, to include files that arrived before their load period."""
        return self.first_day - timedelta(days=days)

    def months(self) -> list[Period]:
        """Return all calendar months that overlap the period, oldest first."""
        months = [Period.month_of(self.first_day)]
        while months[-1].last_day < self.last_day:
            months.append(Period.month_of(months[-1].day_after))
        return months


@dataclass(frozen=True)
class Rules:
    """Business rules configurable per deployment. Name comparisons are case-insensitive."""

    # (drive alias, network share) pairs.
    path_aliases: tuple[tuple[str, str], ...] = (("Y:\\", "\\\\share\\"),)
    # Loads whose path contains one of these words belong to retired feeds.
    excluded_words: tuple[str, ...] = ("sunset",)
    # Suffix that operators append to manually corrected files.
    fixed_suffix: str = "_fixed.txt"
    # Step functions that only list files, and job functions that don't load a specific file.
    listing_functions: tuple[str, ...] = ("Inventory-FTP",)
    ignored_job_functions: tuple[str, ...] = ("SSIS Package",)
    # Step functions known to omit their output from the log.
    repair_functions: tuple[str, ...] = ("Decompress-File", "Copy-File")
    # Lookback window for each log, in days before the period start.
    inventory_lookback_days: int = 5
    step_lookback_days: int = 5
    job_lookback_days: int = 15
    # A modified time at least this many days before creation is too stale to be the arrival time.
    stale_modified_days: int = 5
    # SLA target for frequencies with no agreed target.
    default_target_days: int = 5
    # A tenant fails if a chain of steps exceeds this depth, which any cycle does.
    max_chain_depth: int = 101
    # Stored procedure expected in every tenant's database.
    required_routine: str = "build_turnaround"
    # Measure turnaround for Saturday and Sunday arrivals from Monday 00:00.
    weekend_to_monday: bool = False
    # Periods are cut off at 00:00 on their last day unless this is set.
    include_last_day: bool = False

    def __post_init__(self) -> None:
        # A string passed instead of a list would otherwise be iterated character by character.
        for field in fields(self):
            if isinstance(getattr(self, field.name), str) != isinstance(
                field.default, str
            ):
                raise TypeError(
                    f"{field.name} must be of the same kind as {field.default!r}"
                )

    @classmethod
    def from_toml(cls, path: str) -> Rules:
        """Load rules from a TOML file keyed by field name; omitted fields keep their defaults."""
        with open(path, "rb") as file:
            return cls(
                **{
                    name: _lists_to_tuples(value)
                    for name, value in tomllib.load(file).items()
                }
            )

    def as_json(self) -> str:
        """Serialize the rules to JSON, for storage alongside the output built with them."""
        return json.dumps(asdict(self), sort_keys=True)


def _lists_to_tuples(value):
    return (
        tuple(_lists_to_tuples(item) for item in value)
        if isinstance(value, list)
        else value
    )


DEFAULT_RULES = Rules()


@dataclass(frozen=True)
class Settings:
    """Settings for a named query. All dates derive from ``as_of``, never from the system clock.

    If ``output`` is unset, queries that write tables use a new folder under the cluster's
    checkpoint directory.
    """

    as_of: date = date(2024, 2, 15)
    rules: Rules = DEFAULT_RULES
    output: str | None = None

    @property
    def period(self) -> Period:
        """The reporting month."""
        return Period.month_before(self.as_of)

    @property
    def history(self) -> Period:
        """The period spanning the reporting month, the month before it and the current month."""
        return Period(
            Period.month_before(self.period.first_day).first_day,
            Period.month_of(self.as_of).last_day,
        )


DEFAULT_SETTINGS = Settings()
