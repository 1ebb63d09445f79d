"""Loading a folder of CSV files once each, on small made-up files."""

from __future__ import annotations

import os

import pytest

from barwise.sources import csv_folder
from barwise.sources.csv_folder import load_csv_folder, loaded_files

FILES = {
    "a+ b.csv": "timestamp,ticker,open,high,low,close,volume\n2024-01-02,A,1,2,1,2,5\n\n2024-01-03,A,1,2,1,2\n",
    "b.csv": "ticker,timestamp,open,high,low,close,volume,adj_close\r\nB,2024-01-02,1,2,1,2,5,2\r\n",
    "odd.csv": "ticker,open\nB,1\nB,1\n",
    "header.csv": "timestamp,ticker,open,high,low,close,volume\n",
    "empty.csv": "",
}


def write(folder, files):
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as file:
            file.write(text)


def report(loaded):
    return {os.path.basename(r.file_name): (r.has_adj_close, r.bars, r.malformed, r.skipped) for r in loaded.report.collect()}


def test_each_file_is_loaded_once(spark, scratch_dir):
    source, store = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "store")
    os.mkdir(source)
    write(source, FILES)
    first = load_csv_folder(spark, source, store)
    want = {"b.csv": (True, 1, 0, 0), "odd.csv": (False, 0, 2, 0), "header.csv": (False, 0, 0, 0)}
    found = report(first)
    assert {k.replace("%20", " "): v for k, v in found.items()} == {**want, "a+ b.csv": (False, 1, 1, 1)}
    assert first.malformed.count() == 3
    again = load_csv_folder(spark, source, store)
    assert len(os.listdir(store)) == 1 and again.bars.count() == 2 and report(again) == found
    write(source, {"new.csv": FILES["b.csv"]})
    later = load_csv_folder(spark, source, store)
    assert later.bars.count() == 3 and len(report(later)) == len(found) + 1


def test_a_load_that_stops_halfway_does_not_count(spark, scratch_dir, monkeypatch):
    source, store = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "store")
    os.mkdir(source)
    write(source, {"b.csv": FILES["b.csv"]})

    def fail(*_):
        raise OSError("the disk is full")

    with monkeypatch.context() as patched:
        patched.setattr(csv_folder, "file_report", fail)
        with pytest.raises(OSError):
            load_csv_folder(spark, source, store)
    assert os.listdir(store) and loaded_files(spark, store).bars.count() == 0
    assert load_csv_folder(spark, source, store).bars.count() == 1
