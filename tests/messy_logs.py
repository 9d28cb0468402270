"""Synthetic input tables with frequent key collisions, duplicates and nulls."""

import random
from datetime import datetime, timedelta

TENANTS = ["Acme"] * 5 + [
    "acme",
    "Acme ",
    "O'Neil & Co",
    "Loops",
    "Retired",
    "Unlisted",
]
SCHEDULES = [
    "Daily",
    "Weekly",
    "BiWeekly",
    "Monthly",
    "Adhoc",
    "",
    "  ",
    "Every 1.5 days",
]
FOLDERS = [
    "Y:\\Raw",
    "Y:\\Raw",
    "Y:\\Split\\Dépôt",
    "Y:\\Ftp",
    "Y:\\Sunset",
    "D:\\other\\",
]
STEMS = ["sales_", "sales-", "склад", "在庫 ", "gl[1]", "100%", "x[draft", " a+b"]
PATTERNS = [
    "sales*",
    "SALES_[0-9]*",
    "%",
    "_____[^a-z]%",
    "склад_",
    "gl[[]1]*",
    "x[0-9*",
    "*1",
    "",
]
MAPS = [
    "m.dtsx",
    "C:\\Maps\\m.Map.xml",
    "m.Map.xml",
    "C:\\Maps\\n.tf.xml",
    "n",
    "gone.dtsx",
    "",
]
FUNCTIONS = ["Copy-File", "Copy-File", "Decompress-File", "Merge-File", "Inventory-FTP"]
SIZES = [-1, 0, 1, 500, 500, 500, 501, 90_000]
BOUNDARY_DATES = [
    datetime.fromisoformat(day)
    for day in "2023-12-17 2023-12-27 2024-01-01 2024-01-31 2024-02-01 2024-03-01".split()
]


def generate_records(seed, n_rows=900):
    """Generate all input tables as lists of dictionaries, keyed by table name."""
    rng = random.Random(seed)

    def pick_variant(text):
        unc_variant = text.replace("Y:\\", "\\\\share\\")
        return rng.choice([text, text, text.upper(), text + " ", unc_variant])

    def pick_file(number=None):
        number = (
            rng.choice([0, *rng.choices(range(90), k=9)]) if number is None else number
        )
        name = f"{STEMS[number // 2 % 8]}{number // 16}.{'gz' if number % 5 == 4 else 'csv'}"
        return pick_variant(FOLDERS[number % 6]), pick_variant(name)

    def pick_timestamp():
        if rng.random() < 0.1:
            return rng.choice(BOUNDARY_DATES) + timedelta(
                microseconds=rng.randint(-1, 1)
            )
        if rng.random() < 0.15:
            return datetime(2024, 1, 13, 20) + timedelta(minutes=30 * rng.randrange(12))
        return datetime(2023, 11, 20) + timedelta(minutes=30 * rng.randrange(48 * 115))

    def add_jitter(timestamp):
        return timestamp + timedelta(
            seconds=rng.choice([-7200, 0, 0.25, 1800, 90_000, 500_000])
        )

    def make_scan():
        (folder, name), created_at = pick_file(), pick_timestamp()
        return dict(
            inventory_id=rng.randrange(9),
            zone_name=pick_variant(
                rng.choice(["RAW", "RAW", "SPLIT", "FTP", "ARCHIVE"])
            ),
            path=f"{folder.rstrip()}\\{name}",
            folder=folder,
            file_name=name,
            file_ext=pick_variant("csv"),
            created_at=created_at,
            modified_at=created_at - (add_jitter(created_at) - created_at),
            file_size=rng.choice(SIZES),
            recorded_at=add_jitter(created_at),
        )

    def make_load_attempt():
        (folder, name), started_at = pick_file(), pick_timestamp()
        name = name.rstrip() + rng.choice(["", "", "", " ", "_fixed.txt", ".txt"])
        names = rng.sample([f"{folder.rstrip()}\\{name}", name, name], 2)
        return dict(
            file_name=names[0],
            source_file_name=names[1],
            file_size=rng.choice(SIZES),
            map_name=pick_variant(rng.choice(MAPS)),
            records_written=rng.choice([0, 5, 70]),
            load_start=started_at,
            load_end=add_jitter(started_at),
        )

    def make_step():
        source_number = rng.randrange(80)
        in_folder, in_name = pick_file(source_number)
        out_folder, out_name = pick_file(source_number + rng.randint(1, 9))
        return dict(
            dataset_id=rng.randrange(12),
            function_name=pick_variant(rng.choice(FUNCTIONS)),
            in_folder=in_folder,
            in_name=in_name,
            out_folder=out_folder,
            out_name=rng.choice([out_name, out_name, None]),
            in_size=rng.choice(SIZES),
            started_at=pick_timestamp(),
        )

    def make_job():
        folder, name = pick_file()
        return dict(
            dataset_id=rng.randrange(12),
            log_folder=folder,
            loaded_file=name,
            function_name=pick_variant(rng.choice(["Load", "Load", "SSIS Package"])),
            started_at=pick_timestamp(),
        )

    def make_dataset():
        schedule = pick_variant(rng.choice(SCHEDULES))
        return dict(
            dataset_id=rng.randrange(10),
            dataset_name=rng.choice(STEMS),
            schedule=schedule,
        )

    def make_dataset_detail():
        return dict(
            detail_id=rng.randrange(14),
            dataset_id=rng.randrange(10),
            file_pattern=pick_variant(rng.choice(PATTERNS)),
            file_ext=pick_variant(rng.choice(["csv", "csv", ".csv", "gz"])),
        )

    def make_map():
        return dict(
            map_id=rng.randrange(99),
            detail_id=rng.randrange(14),
            map_name=pick_variant(rng.choice(MAPS)),
            active=rng.random() < 0.8,
        )

    def make_routine():
        routine_type = pick_variant(rng.choice(["PROCEDURE", "FUNCTION"]))
        return dict(
            routine_name=pick_variant("build_turnaround"), routine_type=routine_type
        )

    def make_ola_target():
        return dict(
            frequency=pick_variant(rng.choice(SCHEDULES)), target_days=rng.randrange(4)
        )

    def generate_rows(make_row, count):
        rows = [
            {name: value for name, value in make_row().items() if rng.random() > 0.05}
            | {"tenant": rng.choice(TENANTS)}
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 10)

    self_loop_step = dict(
        in_folder="x",
        in_name="a",
        out_folder="x",
        out_name="a",
        started_at=BOUNDARY_DATES[2],
    )
    return {
        "tenants": [dict(tenant=t, active=t != "Retired") for t in TENANTS[3:-1]],
        "tenant_routines": generate_rows(make_routine, 20),
        "ola": generate_rows(make_ola_target, 12),
        "datasets": generate_rows(make_dataset, 50),
        "dataset_details": generate_rows(make_dataset_detail, 50),
        "maps": generate_rows(make_map, 60),
        "file_inventory": generate_rows(make_scan, n_rows),
        "load_log": generate_rows(make_load_attempt, n_rows),
        "step_log": [
            *generate_rows(make_step, n_rows // 2),
            self_loop_step | dict(tenant="Loops", function_name="Sort"),
        ],
        "job_log": generate_rows(make_job, n_rows // 2),
    }
