"""Invoices laid against metered months. Readings and invoices are made up for the test."""

import datetime as dt
import itertools
import random

import numpy as np

from plantledger.plans import period_alignment as PA
from plantledger.schemas import INVOICES, READINGS

ENERGY = [100, 180, 60, 150, 90, 210, 70, 160, 120, 200]


def rows_of(schema, rows):
    return [tuple(row.get(f.name) for f in schema) for row in rows]


def inputs(spark, billed):
    """Plant P generates ENERGY month by month; ``billed`` lists invoice id, contract, period and energy."""
    readings = [{"reading_id": f"R{m}", "plant_id": "P", "reading_timestamp": dt.datetime(2024, m + 1, 5, tzinfo=dt.timezone.utc),
                 "mw_output": float(e), "status": "FULL_LOAD", "export_file": "e"} for m, e in enumerate(ENERGY)]
    invoices = [{"invoice_id": i, "contract_id": c, "plant_id": "P", "billing_period": p, "energy_delivered_mwh": e, "export_file": "f"}
                for i, c, p, e in billed]
    return spark.createDataFrame(rows_of(READINGS, readings), READINGS), spark.createDataFrame(rows_of(INVOICES, invoices), INVOICES)


def test_planted_shifts_are_found_and_correct_series_stay(spark):
    right = [(f"a{m}", "right", f"2024-{m + 1:02}", 2.0 * e) for m, e in enumerate(ENERGY)]
    behind = [(f"b{m}", "behind", f"{m + 2:02}/2024", 0.5 * e) for m, e in enumerate(ENERGY[:9])]
    twice = [(f"c{m}", "twice", f"2024-{m + 1 - (m == 4):02}", 1.0 * e) for m, e in enumerate(ENERGY)]
    odd = [("d0", "odd", None, 1.0), ("d1", "odd", "2024-13", 1.0), ("d2", None, "2024-01", 1.0), ("d3", "alone", "2024-02", None), ("d4", "old", "1999-01", 0.0)]
    found = PA.shifted_invoices(*inputs(spark, right + behind + twice + odd)).collect()
    assert {(r.invoice_id, r.billing_period, r.proposed_period, r.shift_months) for r in found} == {
        *((f"b{m}", f"2024-{m + 2:02}", f"2024-{m + 1:02}", -1) for m in range(9)), ("c4", "2024-04", "2024-05", 1)}


def test_no_series_of_shifts_is_cheaper():
    pick = random.Random(5)
    for _ in range(40):
        stated = np.sort([pick.randrange(5) for _ in range(4)])
        misfit = np.array([[pick.random() for _ in range(3)] for _ in stated])

        def cost(path):
            total, before = 0.0, (None, 0)
            for i, s in enumerate(path):
                month = stated[i] + s
                if before[0] is not None and month < before[0]:
                    return float("inf")
                total += misfit[i][s + 1] + PA.SHIFTED * abs(s) + PA.SHIFT_BEGINS * (s != before[1]) + PA.BILLED_TWICE * (month == before[0])
                before = (month, s)
            return total

        chosen = PA.best_shifts(stated, misfit)
        assert abs(cost(chosen) - min(map(cost, itertools.product((-1, 0, 1), repeat=4)))) < 1e-9
