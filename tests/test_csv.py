"""CSV exports: dialect, record counts, discovery and the all-or-nothing load."""

from __future__ import annotations

import os

import pytest

from emporium.contracts import RAW_TABLES
from emporium.plans import refresh
from tests.handmade import ROWS


def write(path: str, text: str | bytes) -> str:
    mode = "wb" if isinstance(text, bytes) else "w"
    with open(path, mode, **({} if isinstance(text, bytes) else {"encoding": "utf-8", "newline": ""})) as out:
        out.write(text)
    return path


def field(v):
    if v is None:
        return ""
    if v == "" or any(c in v for c in ',"\n\r'):
        return '"' + v.replace('"', '""') + '"'
    return v


def write_exports(folder: str, rows: dict) -> None:
    for contract in RAW_TABLES:
        lines = [",".join(contract.columns)] + [",".join(field(v) for v in r) for r in rows[contract.name]]
        write(os.path.join(folder, f"{contract.name}.csv"), "\n".join(lines) + "\n")


def test_row_count_check(spark, scratch_dir):
    exports = os.path.join(scratch_dir, "exports")
    os.makedirs(exports)
    write_exports(exports, ROWS)
    run = refresh.load_raw(spark, exports, os.path.join(scratch_dir, "warehouse"))
    tables = {name: run.read(name) for name in ROWS}
    tables["sellers"] = tables["sellers"].limit(0)
    os.remove(os.path.join(exports, "geolocation.csv"))
    report = {r.table_name: (r.csv_records, r.table_rows, r.passed) for r in refresh.check_row_counts(spark, exports, tables).collect()}
    assert report["customers"] == (3, 3, True)
    assert report["sellers"] == (1, 0, False)
    assert report["geolocation"] == (None, 1, False)
