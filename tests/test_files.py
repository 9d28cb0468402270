"""Tests for combining tenant exports and processing files in landing folders."""

import io
import re
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from dockclock import Tables
from dockclock.session import SPARK_ERRORS
from dockclock.sources import filesystem, landing_files
from dockclock.sources.exports import combine_exports
from dockclock.sources.landing_files import (
    CRLF,
    LF,
    convert_newlines,
    copy_with_line_endings,
)
from tests.support import at, row_counts, create_input_table


def read_file_contents(folder):
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file() and not path.is_symlink()
    }


@given(
    text=st.lists(st.sampled_from(b"a\r\n")).map(bytes),
    chunk_bytes=st.integers(1, 5),
    ending=st.sampled_from([CRLF, LF]),
)
def test_newline_conversion_is_independent_of_chunk_boundaries(
    text, chunk_bytes, ending
):
    target = io.BytesIO()
    sizes = copy_with_line_endings(io.BytesIO(text), target, ending, chunk_bytes)
    assert target.getvalue() == re.sub(rb"\r?\n", ending, text)
    assert sizes == (len(text), len(target.getvalue()))


def test_converts_newlines_and_preserves_other_bytes(store, tmp_path):
    # Synthetic contents, including a byte order mark and a byte that is not valid UTF-8.
    originals = {
        "top.csv": b"a\r\nb\nc",
        "t/2024-01-02/_resend 1%.csv": b'\xef\xbb\xbf"x\ny"\r\xff\n',
        "t/2024-01-02/empty.csv": b"",
        "t/.hidden/dir.csv/deep.csv": b"\n\n",
        "t/other.CSV": b"\n",
        "t/other.csv.bak": b"\n",
    }
    source, target, rerun_target = (
        tmp_path / name for name in ("in box", "out", "again")
    )
    for name, content in originals.items():
        (source / name).parent.mkdir(parents=True, exist_ok=True)
        (source / name).write_bytes(content)
    # Unlike a file without read permissions, this one is unreadable even by root.
    (source / "unreadable.csv").symlink_to("/proc/self/mem")

    results_df = convert_newlines(str(source), f"file:{target}", store)
    assert read_file_contents(source) == originals
    assert read_file_contents(target) == {
        "top.csv": b"a\r\nb\r\nc",
        "t/2024-01-02/_resend 1%.csv": b'\xef\xbb\xbf"x\r\ny"\r\xff\r\n',
        "t/2024-01-02/empty.csv": b"",
        "t/.hidden/dir.csv/deep.csv": b"\r\n\r\n",
    }
    assert ("top.csv", 7, 1, None) in row_counts(results_df)
    skipped_df = results_df.filter("error_text IS NOT NULL")
    assert list(row_counts(skipped_df, "file_path")) == [("unreadable.csv",)]

    assert set(
        row_counts(convert_newlines(str(target), str(rerun_target), store), "n_changed")
    ) == {(0,)}
    assert read_file_contents(rerun_target) == read_file_contents(target)


def test_write_error_fails_the_job(store, tmp_path):
    (tmp_path / "in/day").mkdir(parents=True)
    (tmp_path / "in/day/a.csv").write_text("a\n")
    (tmp_path / "out").mkdir()
    (tmp_path / "out/day").write_text("a file where a folder is needed")
    with pytest.raises(SPARK_ERRORS):
        convert_newlines(str(tmp_path / "in"), str(tmp_path / "out"), store)


def test_path_without_scheme_uses_default_filesystem(spark, monkeypatch):
    assert filesystem.qualified(spark, "/in box") == "file:/in box"
    monkeypatch.setattr(filesystem, "qualified", lambda _, path: f"mock://{path}")
    assert landing_files.open_folder(spark, "/landing")[0].type_name == "mock"


@pytest.mark.parametrize("relative", ["", "converted", ".."])
def test_rejects_overlapping_source_and_target_folders(store, tmp_path, relative):
    with pytest.raises(ValueError, match="another folder"):
        convert_newlines(str(tmp_path), f"{tmp_path}/{relative}", store)


def test_combines_valid_exports_and_reports_failures(spark, store, tmp_path):
    valid_tenants = ["007", "Hask & Son's: 100%", "[x]*", ""]
    job = dict(
        log_folder="Y:\\在庫\\", loaded_file="", started_at=at("03-10 02:30:00.000001")
    )
    jobs_df = create_input_table(
        spark,
        "job_log",
        [job | {"tenant": t} for t in [*valid_tenants, "Garbled", "Retired"] * 2],
    )
    exports_dir = tmp_path / "exports"
    writer = jobs_df.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    writer.partitionBy("tenant").json(str(exports_dir))
    # Simulate a corrupt export with a deliberately truncated JSON line.
    (exports_dir / "tenant=Garbled/more.json").write_text('{"dataset_id": ')

    active_tenants = [
        dict(tenant=name, active=True)
        for name in [*valid_tenants, "007", "Garbled", "Silent"]
    ]
    combined_df = combine_exports(
        str(exports_dir),
        "job_log",
        create_input_table(spark, "tenants", active_tenants),
        store,
    )
    assert row_counts(combined_df) == row_counts(
        jobs_df.filter(jobs_df.tenant.isin(valid_tenants))
    )
    assert set(row_counts(Tables(spark, store.folder).source_failures("job_log"))) == {
        ("Garbled", "read", "the export of job_log is unreadable"),
        ("Silent", "read", "the export of job_log is missing"),
    }
