"""Incremental loads: one-pass replays against explicit batch-by-batch loads."""

import datetime as dt

T0 = dt.datetime(2024, 1, 1)


def r(rid, hours, export, mw=1.0):
    ts = None if hours is None else T0 + dt.timedelta(hours=hours)
    return (rid, "PLT1", ts, mw, 0.0, 9000.0, 50.0, 50.0, 11.0, "FULL_LOAD", export)


ROWS = [
    r("a", None, "e1"), r("b", 3, "e1"), r("b", 3, "e1"),          # NULL time and a repeated line
    r("c", 6, "e2"), r("d", 2, "e2"), r("b", 3, "e2"),             # late row and a re-sent copy
    r("e", 6, "e3"), r("f", 9, "e3"), r("g", None, "e3"),          # tie with the mark, NULL later
    r("h", 1, "e4"),
]


def batch_loop(rows):
    """Brute force: strict high-water-mark loads, one export at a time."""
    loaded = []
    for export in sorted({x[-1] for x in rows}):
        marks = [x[2] for x in loaded if x[2] is not None]
        mark = max(marks) if marks else None
        for x in rows:
            if x[-1] == export and (mark is None or (x[2] is not None and x[2] > mark)):
                loaded.append(x)
    return loaded


def test_closing_figures_use_more_tasks_for_more_rows(spark, monkeypatch):
    from plantledger.plans import billing_periods as BP

    monkeypatch.setattr(BP, "VERSIONS_PER_TASK", 10)
    assert BP._dealt_out(spark.range(95), "id").rdd.getNumPartitions() == 10
