"""CSV exports with changed headers and damaged records. The files are made up for the test."""

import datetime as dt
import os

from pyspark.sql import types as T

from plantledger.sources.damaged_csv import land_damaged_csv

COLUMNS = "id string, at timestamp, mw double, note string, file string"
FILES = {
    "a.csv": 'id,at,mw,note,file\n1,2024-01-01 00:00:00,5.5,"x, ""y""",a.csv\n2,2024-01-01 03:00:00,n/a,,a.csv\n3,,7,""\n4,,,"",a.csv\n5,,,,a.csv,more\n',
    "b.csv": 'file,unit,note,mw,at,id\nb.csv,A1,"two\nlines",1e3,2024-01-02 00:00:00.5,6\nb.csv,A1,"a,b",1,soon,7\nlost\nfile,unit,note,mw,at,id\n',
    "c.csv": "id,at\n8,\n",
    "d.csv": "id,at,mw,note,file\n" + ",".join("abcdefghijk") + "\n",
}


def test_every_record_loads_or_is_kept_with_its_text(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/exports")
    for name, text in FILES.items():
        with open(f"{scratch_dir}/exports/{name}", "w") as out:
            out.write(text)
    rows = land_damaged_csv(spark, f"{scratch_dir}/exports", f"{scratch_dir}/tables", T.StructType.fromDDL(COLUMNS), "file").collect()
    good = {r.id: (r.at and r.at.astimezone(dt.timezone.utc).isoformat(), r.mw, r.note, r.file) for r in rows if r.reject_reason is None}
    assert good == {
        "1": ("2024-01-01T00:00:00+00:00", 5.5, 'x, "y"', "a.csv"),
        "4": (None, None, "", "a.csv"),
        "6": ("2024-01-02T00:00:00.500000+00:00", 1000.0, "two\nlines", "b.csv"),
        "8": (None, None, None, None),
    }
    bad = sorted((r.file, r.reject_reason, r.raw_record, r.id, r.mw) for r in rows if r.reject_reason)
    assert bad == [
        ("a.csv", "bad_value", "2,2024-01-01 03:00:00,n/a,,a.csv", None, None),
        ("a.csv", "field_count", '3,,7,""', None, None),
        ("a.csv", "field_count", "5,,,,a.csv,more", None, None),
        ("b.csv", "bad_value", 'b.csv,A1,"a,b",1,soon,7', None, None),
        ("b.csv", "field_count", "lost", None, None),
        ("d.csv", "field_count", ",".join("abcdefghijk"), None, None),
    ]


def test_records_and_headers_of_any_length_are_read_whole(spark, scratch_dir):
    """Made up for the test: a wide header with a wanted column at its end, and a quoted record that is too long."""
    os.makedirs(f"{scratch_dir}/exports")
    long = '"1",' + ",".join("abcdefghij")
    files = {"wide.csv": ",".join([*(f"extra{i}" for i in range(30)), "id"]) + "\n" + "," * 30 + "9\n", "long.csv": f"id,at\n{long}\n"}
    for name, text in files.items():
        with open(f"{scratch_dir}/exports/{name}", "w") as out:
            out.write(text)
    rows = land_damaged_csv(spark, f"{scratch_dir}/exports", f"{scratch_dir}/tables", T.StructType.fromDDL(COLUMNS), "file").collect()
    assert {(r.id, r.reject_reason, r.raw_record) for r in rows} == {(None, "field_count", long), ("9", None, None)}
