"""Build one period's turnaround facts from the logs, for all tenants at once."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockclock.config import DEFAULT_RULES, Period, Rules
from dockclock.functions.clock import (
    count_hour_boundaries,
    truncate_to_hour,
    roll_forward_weekend,
)
from dockclock.functions.paths import original_file_hash
from dockclock.functions.text import ColumnOrName, coalesce_with_source
from dockclock.keys import FILE_KEY, INPUT_KEY, OUTPUT_KEY
from dockclock.operators import catalog, counting, landings, lineage, staging
from dockclock.operators.quantiles import count_by
from dockclock.operators.sieve import BitmapFilter
from dockclock.operators.skew import GROUP_COLUMN, JoinSpec, find_hot_keys
from dockclock.operators.tenants import filter_tenants
from dockclock.session import computed_once, run_concurrently
from dockclock.sources.schemas import LONG, TEXT, TIME, schema_of
from dockclock.sources.scratch import stage
from dockclock.sources.tables import Tables

CATALOG_TABLES = ("datasets", "dataset_details", "maps")
LOG_TABLES = ("file_inventory", "load_log", "step_log", "job_log")
FACT_INPUTS = ("tenants", *CATALOG_TABLES, *LOG_TABLES)

FACT_SCHEMA = schema_of(
    tenant=TEXT,
    turnaround_hours=LONG,
    frequency=TEXT,
    path=TEXT,
    map_name=TEXT,
    in_path=TEXT,
    input_created_at=TIME,
    raw_created_at=TIME,
    split_created_at=TIME,
    ftp_landed_at=TIME,
    load_end=TIME,
)


class FactBuild:
    """The stages of one period's fact build. Each is computed lazily and only once.

    ``facts`` and ``landings`` return individual rows. The methods ending in ``counts`` aggregate
    the same rows into counts, which are enough for summaries and stay small when joins fan out.
    """

    def __init__(self, tables: Tables, period: Period, rules: Rules = DEFAULT_RULES):
        self.tables = tables
        self.period = period
        self.rules = rules

    @classmethod
    def for_active_tenants(
        cls, tables: Tables, period: Period, rules: Rules = DEFAULT_RULES
    ) -> FactBuild:
        """Create a build that filters out inactive and unregistered tenants before any shuffle."""
        return cls.for_tenants(
            tables["tenants"].filter("active"), tables, period, rules
        )

    @classmethod
    def for_tenants(
        cls,
        selected_tenants: DataFrame,
        tables: Tables,
        period: Period,
        rules: Rules = DEFAULT_RULES,
    ) -> FactBuild:
        """Create a build for the selected tenants, pruning logs that are partitioned by tenant."""
        logs = {
            name: filter_tenants(tables[name], selected_tenants) for name in LOG_TABLES
        }
        return cls(tables.replace(**logs), period, rules)

    @computed_once
    def steps(self) -> DataFrame:
        """The processing steps as edges between paths."""
        return staging.prepare_steps(self.tables["step_log"], self.period, self.rules)

    @computed_once
    def jobs(self) -> DataFrame:
        """The loaded paths from the job log, with their datasets."""
        return staging.prepare_jobs(self.tables["job_log"], self.period, self.rules)

    @computed_once
    def scans(self) -> DataFrame:
        """The period's scans with their landing times."""
        return staging.prepare_inventory(
            self.tables["file_inventory"], self.period, self.rules
        )

    @computed_once
    def twins(self) -> landings.Twins:
        """The files that appear in both RAW and SPLIT."""
        return landings.find_twins(self.scans)

    @computed_once
    def numbered_loads(self) -> DataFrame:
        """The loads, with surrogate IDs that joins can use instead of their paths."""
        loads = staging.dedupe_loads(self.tables["load_log"], self.period, self.rules)
        return stage(loads.withColumn(catalog.LOAD_ID, F.monotonically_increasing_id()))

    @computed_once
    def loads(self) -> DataFrame:
        """The deduplicated loads, one per file."""
        return self.numbered_loads.drop(catalog.LOAD_ID)

    @computed_once
    def loaded(self) -> BitmapFilter:
        """A bitmap filter of the loaded files, keyed by original file path."""
        return BitmapFilter.of(self.loads, original_file_hash(self.rules))

    @computed_once
    def lineage(self) -> lineage.Lineage:
        """The traced steps, and the tenants for which lineage tracing failed."""
        return lineage.deepest_chain(self.steps, self.rules)

    @computed_once
    def repaired_steps(self) -> DataFrame:
        """The traced steps, with unlogged outputs filled in."""
        self.prepare("lineage", "loads")
        return lineage.repair_outputs(self.lineage.steps, self.loads, self.rules)

    @computed_once
    def producers(self) -> DataFrame:
        """The dataset, input and output of the steps whose output was logged or filled in."""
        return self.repaired_steps.select(lineage.STEP_KEY).filter(
            F.isnotnull("out_path")
        )

    @computed_once
    def load_producers(self) -> DataFrame:
        """The producers whose output was loaded in the period, plus some false positives."""
        self.prepare("producers", "loaded")
        return stage(self.loaded.passing(self.producers, F.xxhash64(*OUTPUT_KEY)))

    @computed_once
    def input_scans(self) -> DataFrame:
        """The scans of the inputs of ``load_producers``, plus some false positives."""
        input_filter = BitmapFilter.of(self.load_producers, F.xxhash64(*INPUT_KEY))
        return input_filter.passing(self.scans, F.xxhash64(*FILE_KEY))

    @computed_once
    def patterns(self) -> DataFrame:
        """The catalog, indexed for matching against loads."""
        dataset_catalog = catalog.build_dataset_catalog(
            *(self.tables[name] for name in CATALOG_TABLES)
        )
        return catalog.build_catalog_index(dataset_catalog)

    @computed_once
    def schedules(self) -> DataFrame:
        """The schedules of each dataset."""
        return stage(catalog.get_dataset_schedules(self.patterns))

    @computed_once
    def job_match(self) -> JoinSpec:
        """The join spec that assigns schedules to loads via the job log."""
        return catalog.schedule_via_jobs(
            self._near_loads(self.jobs), self.schedules, self.rules
        )

    @computed_once
    def pattern_match(self) -> JoinSpec:
        """The join spec that assigns schedules to loads via the catalog's patterns."""
        return catalog.schedule_via_pattern(
            self.numbered_loads, self.patterns, self.rules
        )

    def prepare(self, *stages: str) -> None:
        """Compute the named stages concurrently."""
        run_concurrently(
            self.tables.spark, *(partial(getattr, self, name) for name in stages)
        )

    def landings(self) -> DataFrame:
        """Return each load with its landing time and the source of that time."""
        self.prepare("input_scans", "twins")
        parts = self._landed(self.loads, self._with_inputs(self.load_producers))
        return reduce(DataFrame.union, parts).select(landings.LANDING_COLUMNS)

    def facts(self, only_paths: DataFrame | None = None) -> DataFrame:
        """Build the fact table; ``only_paths`` limits it to the given ``(tenant, path)`` keys."""
        return reduce(DataFrame.union, self.fact_parts(only_paths))

    def fact_parts(self, only_paths: DataFrame | None = None) -> list[DataFrame]:
        """Return the facts for regular paths, then evenly partitioned facts for any skewed ones."""

        def build_scheduled_producers() -> DataFrame:
            steps = catalog.schedule_via_lineage(self.load_producers, self.schedules)
            return self._with_inputs(stage(steps))

        producers = self._while_tracing(
            build_scheduled_producers, "twins", "job_match", "pattern_match"
        )
        loads = self.numbered_loads
        if only_paths is not None:
            loads = loads.join(only_paths, FILE_KEY, "left_semi")
        schedule_specs = self.pattern_match, self.job_match
        parts = self._landed(catalog.with_map_key(loads), producers, *schedule_specs)
        return [
            self._timed(_with_frequency(part)).select(FACT_SCHEMA.names)
            for part in parts
        ]

    def landing_counts(self, *load_columns: str) -> DataFrame:
        """Count landings as ``n``, grouped by path, the given load columns and source."""
        loads = counting.with_unit_count(self._while_tracing(self._grouped_loads))
        load_counts = counting.count_loads(loads, load_columns)
        return self._count_landings(load_counts, self.load_producers).drop(GROUP_COLUMN)

    def fact_counts(self, *load_columns: str, by_dataset: bool = False) -> DataFrame:
        """Count facts as ``n``, grouped as in ``landing_counts`` and also by schedule.

        Each row also has its ``frequency``, its ``load_end`` truncated to the hour and, if
        ``by_dataset`` is set, the datasets that the schedules come from.
        """

        def get_schedule_columns(source: str) -> list[str]:
            return [f"{source}_schedule", *[f"{source}_dataset"] * by_dataset]

        def count_loads() -> DataFrame:
            self.prepare("schedules", "loads", "twins")
            loads = self._grouped_loads()
            has_hot_keys = bool(find_hot_keys(FILE_KEY, self.loads))
            matched = catalog.count_via_pattern(
                loads, self.patterns, self.rules, has_hot_keys
            )
            end_hour = truncate_to_hour("load_end").alias("load_end")
            return counting.count_loads(
                matched, [*get_schedule_columns("pattern"), end_hour, *load_columns]
            )

        loads = self._while_tracing(count_loads)
        steps = catalog.schedule_via_lineage(self.load_producers, self.schedules)
        jobs = catalog.job_schedules(self._near_loads(self.jobs), self.schedules)
        job_spec = JoinSpec(
            count_by(jobs, *FILE_KEY, *get_schedule_columns("job")),
            FILE_KEY,
            original_file_hash(self.rules),
        )
        landed = self._count_landings(loads, steps, *get_schedule_columns("step"))
        return _with_frequency(counting.join_counts(landed, job_spec)).drop(
            GROUP_COLUMN
        )

    def timed_counts(self, *load_columns: str) -> DataFrame:
        """Return ``fact_counts`` split by the hour of ``landed_at``, with ``turnaround_hours``."""
        return self._timed(
            counting.split_by_landing_hour(self.fact_counts(*load_columns))
        )

    def _while_tracing(
        self, build_fn: Callable[[], DataFrame], *stages: str
    ) -> DataFrame:
        """Run ``build_fn`` while the producers and the named stages are computed concurrently."""
        prepare_stages = partial(self.prepare, "input_scans", *stages)
        return run_concurrently(self.tables.spark, build_fn, prepare_stages)[0]

    def _near_loads(self, df: DataFrame) -> DataFrame:
        """Prefilter to rows whose ``path`` was loaded in the period, plus some false positives."""
        return self.loaded.passing(df, original_file_hash(self.rules))

    def _with_inputs(self, steps: DataFrame) -> DataFrame:
        return stage(landings.match_input_landing(steps, self.input_scans))

    def _landed(
        self, loads: DataFrame, producers: DataFrame, *extra_specs: JoinSpec
    ) -> list[DataFrame]:
        valid_loads = self.lineage.without_failed(loads)
        scans = self._near_loads(self.scans)
        return landings.load_landings(
            valid_loads, producers, scans, self.twins, self.rules, *extra_specs
        )

    def _grouped_loads(self) -> DataFrame:
        self.prepare("lineage", "loads", "twins")
        with_zone_matches = landings.match_twin(
            self.lineage.without_failed(self.loads), self.twins
        )
        return with_zone_matches.withColumn(
            GROUP_COLUMN, original_file_hash(self.rules)
        )

    def _count_landings(
        self, loads: DataFrame, steps: DataFrame, *step_columns: str
    ) -> DataFrame:
        input_counts = counting.count_scans(self.input_scans)
        producer_counts = counting.count_producers(steps, input_counts, step_columns)
        scan_counts = counting.count_scans(self._near_loads(self.scans))
        return counting.count_landings(loads, producer_counts, scan_counts, self.rules)

    def _timed(self, df: DataFrame) -> DataFrame:
        start = (
            roll_forward_weekend("landed_at")
            if self.rules.weekend_to_monday
            else "landed_at"
        )
        return df.withColumn(
            "turnaround_hours", count_hour_boundaries(start, "load_end")
        )


def _with_frequency(df: DataFrame) -> DataFrame:
    schedule, source = coalesce_with_source(
        {name: f"{name}_schedule" for name in catalog.SCHEDULE_SOURCES}
    )
    return df.withColumns({"frequency": F.rtrim(schedule), "frequency_source": source})
