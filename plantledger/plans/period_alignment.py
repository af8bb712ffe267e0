"""Invoices billed under another month than the one their energy was metered in.

A contract's invoices, in order of their billing periods, are laid against the plant's metered
months so that the whole series fits best. A month billed twice beside one never billed, or a
series that runs a month behind, then shows as a shift.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantledger.functions.aggregates import exact_sum
from plantledger.functions.cleaning import parse_iso_date
from plantledger.plans import silver_events as SE
from plantledger.plans.billing_periods import latest_readings

#: An invoice is tried against this many months before and after its own.
MAX_SHIFT = 3
#: Costs, in the unit of energy misfit (a difference of ten percent costs about 0.1).
MISFIT_LIMIT = 1.0  # energy far off, or a month without telemetry
BILLED_TWICE = 1.0  # two invoices of a contract for one month
SHIFT_BEGINS = 0.4  # the shift differs from that of the invoice before
SHIFTED = 0.02  # each month of shift, so that equal fits stay as stated

_RESULT = "invoice_id string, contract_id string, plant_id string, stated date, billed_mwh double, month date, metered_mwh double, shift int"


def best_shifts(stated: np.ndarray, misfit: np.ndarray) -> np.ndarray:
    """The cheapest shift of each invoice, by dynamic programming.

    ``stated`` are month numbers in order; ``misfit`` has a row per invoice and a column per shift
    from ``-k`` to ``k``. Invoices keep their order: none may move before the one preceding it.
    """
    reach = misfit.shape[1] // 2
    shifts = np.arange(-reach, reach + 1)
    step = SHIFT_BEGINS * (shifts[:, None] != shifts)
    own = misfit + SHIFTED * np.abs(shifts)
    total, came_from = own[0] + SHIFT_BEGINS * (shifts != 0), []
    for i in range(1, len(stated)):
        ahead = (stated[i] + shifts) - (stated[i - 1] + shifts)[:, None]
        costs = total[:, None] + step + np.where(ahead > 0, 0.0, np.where(ahead == 0, BILLED_TWICE, np.inf))
        came_from.append(costs.argmin(0))
        total = costs.min(0) + own[i]
    path = [int(total.argmin())]
    for back in reversed(came_from):
        path.append(int(back[path[-1]]))
    return shifts[path[::-1]]


def usual_ratio(ratio: np.ndarray) -> float:
    """What share of the plant's energy a contract bills (as a logarithm), for it may take a fixed part of it.

    It is the median at the shift where the ratios of all invoices agree best.
    """
    shifts = [column[~np.isnan(column)] for column in ratio.T]
    known = max(map(len, shifts))
    medians = [(np.median(np.abs(c - np.median(c))), float(np.median(c))) for c in shifts if len(c) and 2 * len(c) >= known]
    return min(medians)[1] if medians else 0.0


def _align(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["stated", "invoice_date", "invoice_id", "shift"], na_position="last")
    width = 2 * MAX_SHIFT + 1
    billed, metered = (rows[c].to_numpy(float).reshape(-1, width) for c in ("billed_mwh", "metered_mwh"))
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = np.log(billed / metered)
    ratio[~np.isfinite(ratio)] = np.nan
    misfit = np.minimum(np.nan_to_num(np.abs(ratio - usual_ratio(ratio)), nan=MISFIT_LIMIT), MISFIT_LIMIT)
    months = pd.to_datetime(rows["stated"]).to_numpy()[::width].astype("datetime64[M]").astype(int)
    chosen = best_shifts(months, misfit)
    return rows[rows["shift"].to_numpy() == np.repeat(chosen, width)].drop(columns="invoice_date")


def shifted_invoices(raw_readings: DataFrame, raw_invoices: DataFrame) -> DataFrame:
    """One row per invoice that fits another month better: the month it states, the month proposed, and the energy of each.

    Readings and invoices count as their latest export states them. Invoices without plant, contract
    or a readable billing period (``yyyy-MM`` or ``MM/yyyy``) take no part. Telemetry is summed to
    months before it meets invoices; a task holds the invoices of one contract, a few a year.
    """
    metered = (latest_readings(raw_readings).where("plant_id is not null and reading_date is not null")
               .groupBy("plant_id", F.trunc("reading_date", "month").alias("month")).agg(exact_sum("energy_mwh").alias("metered_mwh")))
    iso = F.regexp_replace(F.trim("billing_period"), r"^(\d{2})/(\d{4})$", "$2-$1")
    invoices = (SE.latest_per_key(raw_invoices, "invoice_id", "export_file")
                .withColumn("stated", parse_iso_date(F.concat(iso, F.lit("-01"))))
                .where("plant_id is not null and contract_id is not null and stated is not null")
                .select("invoice_id", "contract_id", "plant_id", "stated", "invoice_date", F.col("energy_delivered_mwh").alias("billed_mwh"),
                        F.explode(F.sequence(F.lit(-MAX_SHIFT), F.lit(MAX_SHIFT))).alias("shift"))
                .withColumn("month", F.add_months("stated", F.col("shift"))))
    aligned = invoices.join(metered, ["plant_id", "month"], "left").select(
        "invoice_id", "contract_id", "plant_id", "stated", "billed_mwh", "month", "metered_mwh", "shift", "invoice_date",
    ).groupBy("plant_id", "contract_id").applyInPandas(_align, _RESULT)
    own = metered.select("plant_id", F.col("month").alias("stated"), F.col("metered_mwh").alias("stated_metered_mwh"))
    return aligned.where("shift != 0").join(own, ["plant_id", "stated"], "left").select(
        "invoice_id", "contract_id", "plant_id", F.date_format("stated", "yyyy-MM").alias("billing_period"),
        F.date_format("month", "yyyy-MM").alias("proposed_period"), F.col("shift").alias("shift_months"),
        "billed_mwh", "stated_metered_mwh", F.col("metered_mwh").alias("proposed_metered_mwh"))
