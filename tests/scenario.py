"""Synthetic January data for one tenant, small enough to calculate every result by hand."""

from tests.support import TENANT, at

# (schedule, file pattern, map name, map active flag) for datasets 1 to 5.
CATALOG = [
    ("Daily", "sales*", r"C:\maps\sales.dtsx", True),
    ("Weekly", "stock*", "stock.Map.xml", True),
    ("Monthly", "gl[0-9]*", "gl.tf.xml", True),
    ("Daily", "old*", "old.dtsx", False),
    ("", "misc*", "misc.dtsx", True),
]


def basename(path):
    return path.rpartition("\\")[2]


def make_scan(zone, path, size, created_at, modified_at=None):
    return dict(
        zone_name=zone,
        path=path,
        file_name=basename(path),
        file_size=size,
        created_at=at(created_at),
        modified_at=at(modified_at),
    )


def load(path, size, map_name, ended_at, started_at=None):
    return dict(
        file_name=path,
        source_file_name=basename(path),
        file_size=size,
        map_name=map_name,
        load_start=at(started_at or ended_at),
        load_end=at(ended_at),
    )


def step(dataset_id, function_name, source, target, started_at="01-09 00:00"):
    in_folder, _, in_name = source.rpartition("\\")
    out_folder, _, out_name = target.rpartition("\\") if target else (None, None, None)
    return dict(
        dataset_id=dataset_id,
        function_name=function_name,
        in_folder=in_folder,
        in_name=in_name,
        out_folder=out_folder,
        out_name=out_name,
        started_at=at(started_at),
    )


SCANS = [
    make_scan("RAW", r"Y:\raw\sales1.csv", 1, "01-02 10:59"),
    make_scan("RAW", r"Y:\raw\sales2.csv", 2, "01-02 10:01"),
    make_scan("RAW", r"Y:\raw\sales3.csv", 3, "01-06 08:00"),
    make_scan("RAW", r"Y:\raw\sales4.csv", 4, "01-07 08:00"),
    make_scan("FTP", r"Y:\ftp\sales5.zip", 50, "01-08 00:00"),
    make_scan("RAW", r"Y:\raw\sales5.zip", 50, "01-09 00:00"),
    make_scan("RAW", r"Y:\raw\stock1.csv", 6, "01-10 00:00"),
    make_scan("SPLIT", r"Y:\split\stock1.csv", 6, "01-12 00:00"),
    make_scan("SPLIT", r"Y:\split\stock2.csv", 7, "01-18 06:00", "01-16 06:00"),
    make_scan("SPLIT", r"Y:\split\stock3.csv", 8, "01-22 00:30", "01-17 23:30"),
    make_scan("RAW", r"Y:\raw\gl1.gz", 90, "01-23 00:00"),
    make_scan("RAW", r"\\share\raw\old1.csv", 10, "01-02 00:00"),
    make_scan("RAW", r"y:\RAW\MISC1.CSV", 12, "01-03 00:00"),
]
STEPS = [
    step(1, "Copy-File", r"Y:\ftp\sales5.zip", r"Y:\raw\sales5.zip"),
    step(1, "Decompress-File", r"Y:\raw\sales5.zip", r"Y:\split\sales5.csv"),
    step(3, "Decompress-File", r"Y:\raw\gl1.gz", None),
    step(1, "Inventory-FTP", r"Y:\ftp\sales1.csv", r"Y:\raw\sales1.csv"),
]
JOB = dict(
    dataset_id=2,
    log_folder=r"Y:\split",
    loaded_file="stock1.csv",
    function_name="Load",
    started_at=at("01-14 00:00"),
)
LOADS = [
    load(r"Y:\raw\sales1.csv", 1, "sales.dtsx", "01-02 11:01"),
    load(r"Y:\raw\sales1.csv", 1, "sales.dtsx", "01-03 09:00"),
    load(r"Y:\raw\sales2.csv", 2, "sales.dtsx", "01-02 10:59"),
    load(r"Y:\raw\sales3.csv", 3, "sales.dtsx", "01-08 07:00"),
    load(r"Y:\raw\sales4.csv", 4, "sales.dtsx", "01-07 20:00"),
    load(r"Y:\split\sales5.csv_fixed.txt", 5, "other", "01-11 00:00"),
    load(r"Y:\split\stock1.csv", 6, "other", "01-15 00:00"),
    load(r"Y:\split\stock2.csv", 7, "stock.Map.xml", "01-25 06:00"),
    load(r"Y:\split\stock3.csv", 8, r"C:\maps\stock.Map.xml", "01-22 05:00"),
    load(r"Y:\split\gl1.gz.csv", 9, "other", "01-24 06:00"),
    load(r"Y:\raw\old1.csv", 10, "old.dtsx", "01-08 00:00"),
    load(r"Y:\raw\gl2.csv", 11, "gl.tf.xml", "01-20 00:00"),
    load(r"Y:\raw\misc1.csv", 12, "misc.dtsx", "01-03 10:00"),
    load(r"Y:\Sunset\sales6.csv", 13, "sales.dtsx", "01-10 00:00"),
    load(r"Y:\raw\sales7.csv", 14, "sales.dtsx", "01-31 09:00"),
]

# (file name, turnaround hours, turnaround hours with weekend arrivals moved to Monday, frequency)
EXPECTED_FACTS = [
    ("sales1.csv", 1, 1, "Daily"),
    ("sales2.csv", 0, 0, "Daily"),
    ("sales3.csv", 47, 7, "Daily"),
    ("sales4.csv", 12, -4, "Daily"),
    ("sales5.csv_fixed.txt", 48, 48, "Daily"),
    ("stock1.csv", 120, 120, "Weekly"),
    ("stock1.csv", 120, 120, "Weekly"),
    ("stock2.csv", 216, 216, "Weekly"),
    ("stock3.csv", 5, 5, None),
    ("gl1.gz.csv", 30, 30, "Monthly"),
    ("old1.csv", 144, 144, None),
    ("gl2.csv", None, None, "Monthly"),
    ("misc1.csv", 10, 10, ""),
]


def build_records(*tenants):
    """Build the records for all input tables, with identical logs for each tenant."""
    tenants = tenants or (TENANT,)
    catalog_entries = list(enumerate(CATALOG, 1))
    tenant_tables = {
        "tenants": [dict(active=True)],
        "datasets": [
            dict(dataset_id=n, schedule=entry[0]) for n, entry in catalog_entries
        ],
        "dataset_details": [
            dict(detail_id=n, dataset_id=n, file_pattern=entry[1], file_ext="csv")
            for n, entry in catalog_entries
        ],
        "maps": [
            dict(map_id=n, detail_id=n, map_name=e[2], active=e[3])
            for n, e in catalog_entries
        ],
        "file_inventory": SCANS,
        "load_log": LOADS,
        "step_log": STEPS,
        "job_log": [JOB, JOB],
    }
    ola_targets = [
        dict(frequency="Daily", target_days=1),
        dict(frequency="Weekly", target_days=7),
    ]
    return {"ola": ola_targets} | {
        name: [row | {"tenant": tenant} for tenant in tenants for row in rows]
        for name, rows in tenant_tables.items()
    }
