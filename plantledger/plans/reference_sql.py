"""Reference SQL (DuckDB dialect) for the jobs in ``queries``.

Each constant states, over the raw feeds registered as views under their
feed names, what one job returns. They are independent restatements used to
test the Spark jobs, so they favour plainness over speed. Spark semantics
that DuckDB spells differently are written out with the helpers below:
half-up rounding of the shortest decimal text of a double (Spark's ``round``),
exact sums as scaled integers, strict ISO date parsing and Spark's
space-delimited ``initcap``.
"""

from __future__ import annotations

RUN_TS = "TIMESTAMP '2025-01-01 02:00:00'"
AS_OF = "DATE '2025-01-01'"


def rnd(x: str, n: int) -> str:
    return f"round(CAST(CAST(({x}) AS VARCHAR) AS DECIMAL(38,18)), {n})::DOUBLE"


def xsum(x: str) -> str:
    return f"(CAST(SUM(CAST(round_even(({x}) * 1000000.0, 0) AS BIGINT)) AS DOUBLE) / 1000000.0)"


def xavg(x: str) -> str:
    return (f"(CAST(SUM(CAST(round_even(({x}) * 1000000.0, 0) AS BIGINT)) AS DOUBLE)"
            f" / (COUNT({x}) * 1000000.0))")


def iso_ok(s: str) -> str:
    return f"(regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST({s} AS DATE) IS NOT NULL)"


def pdate(s: str) -> str:
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({s} AS DATE) END)"


def initcap(s: str) -> str:
    return f"array_to_string(list_transform(string_split(lower(trim({s})), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"


def ym(d: str) -> str:
    return f"strftime({d}, '%Y-%m')"


def md5_of(cols: list[str]) -> str:
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in cols)
    return f"md5(concat_ws('||', {parts}))"


def skey(key: str, start: str) -> str:
    return f"sha256({key} || '||' || strftime({start}, '%Y-%m-%d'))"


def load_ts(day: str) -> str:
    return f"(CAST({day} AS TIMESTAMP) + INTERVAL 2 HOUR)"


PLANT_TRACKED = ["plant_name", "location", "region", "installed_capacity_mw", "available_capacity_mw",
                 "fuel_type", "client_id", "client_name", "last_upgrade_date"]
CONTRACT_TRACKED = ["tariff_usd_per_mwh", "contracted_capacity_mw", "contract_end_date", "billing_cycle",
                    "currency"]
CONTRACT_VALUES = ("client_id, client_name, plant_id, contract_type, contracted_capacity_mw, tariff_usd_per_mwh, "
                   "contract_start_date, contract_end_date, billing_cycle, currency, contract_duration_years, "
                   "annual_contracted_revenue_usd")
PLANT_VALUES = ("plant_name, location, region, installed_capacity_mw, available_capacity_mw, fuel_type, "
                "client_id, client_name, commissioning_date, last_upgrade_date")

MW = "CASE WHEN mw_output < 0 THEN 0.0::DOUBLE ELSE mw_output END"
SEV = ("CASE WHEN upper(severity) = 'CRITICAL' THEN 'CRITICAL' WHEN upper(severity) = 'WARNING' THEN 'WARNING' "
       "WHEN upper(severity) = 'INFO' THEN 'INFO' ELSE 'UNKNOWN' END")
PAY = ("CASE WHEN upper(payment_status) = 'PAID' THEN 'Paid' WHEN upper(payment_status) = 'OUTSTANDING' "
       "THEN 'Outstanding' ELSE 'Unknown' END")

# Layer definitions shared by the jobs' SQL, as common table expressions.
LAYERS = f"""
WITH
r0 AS (
  SELECT *, (reading_timestamp AT TIME ZONE 'UTC') AS ts, {MW} AS mw FROM scada_plant_hourly
),
silver_plant_readings AS (
  SELECT reading_id, plant_id, ts AS reading_timestamp, mw AS mw_output, fuel_consumed_mscf,
    CASE WHEN heat_rate_btu_kwh BETWEEN 7000 AND 15000 THEN heat_rate_btu_kwh END AS heat_rate_btu_kwh,
    load_factor_pct,
    CASE WHEN frequency_hz BETWEEN 48 AND 52 THEN frequency_hz END AS frequency_hz,
    voltage_kv, status, export_file,
    {rnd("mw * 3.0::DOUBLE", 4)} AS energy_mwh,
    CASE WHEN upper(status) = 'OFFLINE' THEN 0 ELSE 1 END AS is_available,
    CASE WHEN load_factor_pct >= 90 THEN 'PEAK' WHEN load_factor_pct >= 70 THEN 'MID'
         WHEN load_factor_pct > 0 THEN 'BASE' ELSE 'OFFLINE' END AS load_profile,
    CAST(ts AS DATE) AS reading_date, CAST(hour(ts) AS INTEGER) AS reading_hour,
    CAST(month(ts) AS INTEGER) AS reading_month, CAST(year(ts) AS INTEGER) AS reading_year,
    {RUN_TS} AS _silver_load_ts
  FROM r0
),
a0 AS (
  SELECT *, (alarm_timestamp AT TIME ZONE 'UTC') AS ats, {SEV} AS sev FROM scada_equipment_alarms
),
silver_equipment_alarms AS (
  SELECT alarm_id, plant_id, equipment_id, ats AS alarm_timestamp, alarm_code, alarm_short_name,
    alarm_description, sev AS severity, duration_minutes,
    (resolved_timestamp AT TIME ZONE 'UTC') AS resolved_timestamp, operator_id, export_file,
    CASE WHEN sev = 'CRITICAL' THEN {rnd("duration_minutes / 60.0::DOUBLE", 3)} ELSE 0.0::DOUBLE END AS downtime_hrs,
    CAST(ats AS DATE) AS alarm_date, CAST(month(ats) AS INTEGER) AS alarm_month,
    CAST(year(ats) AS INTEGER) AS alarm_year, {RUN_TS} AS _silver_load_ts
  FROM a0
),
silver_fuel_deliveries AS (
  SELECT delivery_id, plant_id, dd AS delivery_date, fuel_type,
    CASE WHEN volume_mscf > 0 THEN volume_mscf END AS volume_mscf, unit_cost_usd_mscf,
    CASE WHEN total_cost_usd >= 0 THEN total_cost_usd END AS total_cost_usd,
    supplier, pipeline_segment, export_file,
    CAST(month(dd) AS INTEGER) AS delivery_month, CAST(year(dd) AS INTEGER) AS delivery_year,
    {RUN_TS} AS _silver_load_ts
  FROM (SELECT *, {pdate("delivery_date")} AS dd FROM erp_fuel_deliveries)
),
i0 AS (
  SELECT *, {pdate("invoice_date")} AS idt, {pdate("payment_date")} AS pdt, {PAY} AS st
  FROM erp_invoices
),
silver_invoices AS (
  SELECT invoice_id, contract_id, client_id, plant_id, billing_period, energy_delivered_mwh,
    capacity_charge_usd, energy_charge_usd, total_invoice_usd, idt AS invoice_date,
    st AS payment_status, pdt AS payment_date, export_file,
    CAST(pdt - idt AS INTEGER) AS days_to_payment,
    coalesce(st = 'Outstanding' AND ({AS_OF} - idt) > 30, false) AS is_overdue,
    {RUN_TS} AS _silver_load_ts
  FROM i0
  QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY export_file DESC) = 1
),
pm_all AS (
  SELECT DISTINCT plant_id, {initcap("plant_name")} AS plant_name, location,
    CASE WHEN region IS NULL OR trim(region) = '' THEN 'Ghana' ELSE region END AS region,
    installed_capacity_mw,
    CASE WHEN available_capacity_mw > installed_capacity_mw THEN installed_capacity_mw
         ELSE available_capacity_mw END AS available_capacity_mw,
    fuel_type, client_id, client_name, {pdate("commissioning_date")} AS commissioning_date,
    {pdate("last_upgrade_date")} AS last_upgrade_date, snapshot_date
  FROM erp_plant_master WHERE plant_id IS NOT NULL
),
pm_conflict AS (SELECT plant_id, snapshot_date FROM pm_all GROUP BY ALL HAVING count(*) > 1),
pm_clean AS (
  SELECT * FROM pm_all a WHERE NOT EXISTS (
    SELECT 1 FROM pm_conflict c WHERE c.plant_id = a.plant_id AND c.snapshot_date = a.snapshot_date)
),
pm_open AS (
  SELECT * FROM (
    SELECT *, lag(_row_hash) OVER (PARTITION BY plant_id ORDER BY snapshot_date) AS prev_hash
    FROM (SELECT *, {md5_of(PLANT_TRACKED)} AS _row_hash FROM pm_clean)
  ) WHERE prev_hash IS NULL OR prev_hash <> _row_hash
),
silver_plant_master AS (
  SELECT plant_id, {PLANT_VALUES}, _row_hash, {skey("plant_id", "snapshot_date")} AS skey,
    snapshot_date AS effective_start_date,
    coalesce(lead(snapshot_date) OVER w, DATE '9999-12-31') AS effective_end_date,
    lead(snapshot_date) OVER w IS NULL AS is_current,
    {load_ts("snapshot_date")} AS _silver_load_ts
  FROM pm_open WINDOW w AS (PARTITION BY plant_id ORDER BY snapshot_date)
),
ct_tag AS (
  SELECT *, CASE
    WHEN contract_id IS NULL OR tariff_usd_per_mwh < 0 THEN 'null_key_or_negative_tariff'
    WHEN tariff_usd_per_mwh IS NULL THEN 'null_tariff'
    WHEN NOT coalesce({iso_ok("contract_start_date")}, false) THEN 'invalid_start_date' END AS dq_reason
  FROM erp_contracts
),
ct_all AS (
  SELECT DISTINCT contract_id, client_id, {initcap("client_name")} AS client_name, plant_id,
    upper(trim(contract_type)) AS contract_type, contracted_capacity_mw, tariff_usd_per_mwh,
    {pdate("contract_start_date")} AS contract_start_date, {pdate("contract_end_date")} AS contract_end_date,
    {initcap("billing_cycle")} AS billing_cycle, currency,
    {rnd(f"CAST({pdate('contract_end_date')} - {pdate('contract_start_date')} AS DOUBLE) / 365.25::DOUBLE", 1)}
      AS contract_duration_years,
    {rnd("contracted_capacity_mw * 8760 * 0.9::DOUBLE * tariff_usd_per_mwh", 2)} AS annual_contracted_revenue_usd,
    snapshot_date
  FROM ct_tag WHERE dq_reason IS NULL
),
ct_conflict AS (
  SELECT contract_id, snapshot_date, contract_start_date FROM ct_all GROUP BY ALL HAVING count(*) > 1
),
ct_clean AS (
  SELECT * FROM ct_all a WHERE NOT EXISTS (
    SELECT 1 FROM ct_conflict c WHERE c.contract_id = a.contract_id AND c.snapshot_date = a.snapshot_date
      AND c.contract_start_date = a.contract_start_date)
),
ct_rejects AS (
  SELECT * REPLACE (CASE WHEN dq_reason IS NULL THEN 'conflicting_rows' ELSE dq_reason END AS dq_reason)
  FROM ct_tag t
  WHERE dq_reason IS NOT NULL OR EXISTS (
    SELECT 1 FROM ct_conflict c WHERE c.contract_id = t.contract_id AND c.snapshot_date = t.snapshot_date
      AND c.contract_start_date = {pdate("t.contract_start_date")})
),
ct_el AS (
  SELECT *, {md5_of(CONTRACT_TRACKED)} AS _row_hash,
    max(contract_start_date) OVER (PARTITION BY contract_id, snapshot_date) AS latest_start
  FROM ct_clean WHERE contract_start_date <= snapshot_date
),
ct_cand AS (
  SELECT *, row_number() OVER w = 1 AS is_first,
    max(contract_start_date) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM ct_el WHERE contract_start_date = latest_start
  WINDOW w AS (PARTITION BY contract_id ORDER BY snapshot_date)
),
ct_acc AS (
  SELECT * FROM (
    SELECT *, lag(contract_start_date) OVER w AS prev_start, lag(_row_hash) OVER w AS prev_hash
    FROM ct_cand WHERE prev_max IS NULL OR contract_start_date >= prev_max
    WINDOW w AS (PARTITION BY contract_id ORDER BY snapshot_date)
  ) WHERE is_first OR prev_start <> contract_start_date OR prev_hash <> _row_hash
),
ct_vers AS (
  SELECT contract_id, {CONTRACT_VALUES}, _row_hash, snapshot_date AS effective_start_date,
    snapshot_date AS load_day
  FROM ct_acc WHERE NOT is_first
  UNION ALL
  SELECT e.contract_id, {", ".join("e." + c.strip() for c in CONTRACT_VALUES.split(","))}, e._row_hash,
    e.contract_start_date, e.snapshot_date
  FROM ct_el e JOIN (SELECT contract_id, snapshot_date FROM ct_acc WHERE is_first) f
    ON e.contract_id = f.contract_id AND e.snapshot_date = f.snapshot_date
),
silver_contracts AS (
  SELECT contract_id, {CONTRACT_VALUES}, _row_hash, {skey("contract_id", "effective_start_date")} AS skey,
    effective_start_date,
    coalesce(lead(effective_start_date) OVER w, DATE '9999-12-31') AS effective_end_date,
    lead(effective_start_date) OVER w IS NULL AS is_current,
    {load_ts("load_day")} AS _silver_load_ts
  FROM ct_vers WINDOW w AS (PARTITION BY contract_id ORDER BY effective_start_date)
),
dq_quarantine AS (
  SELECT 'erp_plant_master' AS dq_source, reason AS dq_reason,
    {load_ts("snapshot_date")} AS dq_timestamp, snapshot_date, plant_id, plant_name, location, region,
    installed_capacity_mw, available_capacity_mw, fuel_type, client_id, client_name, commissioning_date,
    last_upgrade_date, NULL::VARCHAR AS contract_id, NULL::VARCHAR AS contract_type,
    NULL::DOUBLE AS contracted_capacity_mw, NULL::DOUBLE AS tariff_usd_per_mwh,
    NULL::VARCHAR AS contract_start_date, NULL::VARCHAR AS contract_end_date,
    NULL::VARCHAR AS billing_cycle, NULL::VARCHAR AS currency
  FROM (
    SELECT *, 'null_business_key' AS reason FROM erp_plant_master WHERE plant_id IS NULL
    UNION ALL
    SELECT *, 'conflicting_rows' FROM erp_plant_master p WHERE EXISTS (
      SELECT 1 FROM pm_conflict c WHERE c.plant_id = p.plant_id AND c.snapshot_date = p.snapshot_date))
  UNION ALL
  SELECT 'erp_contracts', dq_reason, {load_ts("snapshot_date")}, snapshot_date, plant_id, NULL, NULL, NULL,
    NULL::DOUBLE, NULL::DOUBLE, NULL, client_id, client_name, NULL, NULL, contract_id, contract_type,
    contracted_capacity_mw, tariff_usd_per_mwh, contract_start_date, contract_end_date, billing_cycle, currency
  FROM ct_rejects
),
cur_contract AS (
  SELECT * FROM silver_contracts WHERE is_current AND plant_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY plant_id ORDER BY contract_start_date DESC, contract_id DESC) = 1
),
gold_dim_plants AS (
  SELECT p.skey AS plant_key, p.plant_id, p.plant_name, p.location, p.region, p.installed_capacity_mw,
    p.available_capacity_mw, p.fuel_type, p.client_id, p.client_name, p.commissioning_date,
    p.last_upgrade_date, c.contract_id, c.contract_type, c.contracted_capacity_mw, c.tariff_usd_per_mwh,
    c.contract_start_date, c.contract_end_date, c.annual_contracted_revenue_usd,
    {rnd("c.contracted_capacity_mw / NULLIF(p.installed_capacity_mw, 0) * 100", 1)} AS utilisation_capacity_pct,
    {RUN_TS} AS _gold_load_ts
  FROM silver_plant_master p LEFT JOIN cur_contract c ON p.plant_id = c.plant_id
  WHERE p.is_current
),
gold_dim_contracts AS (
  SELECT c.skey AS contract_key, c.contract_id, c.client_id, c.client_name, c.plant_id,
    p.plant_name, p.location AS plant_location, p.region AS plant_region, c.contract_type,
    c.contracted_capacity_mw, c.tariff_usd_per_mwh, c.contract_start_date, c.contract_end_date,
    c.contract_duration_years, c.annual_contracted_revenue_usd, c.billing_cycle, c.currency,
    CASE WHEN c.is_current THEN 'Active' WHEN c.contract_end_date < {AS_OF} THEN 'Expired'
         ELSE 'Superseded' END AS contract_status,
    CASE WHEN c.is_current THEN {rnd(f"CAST(c.contract_end_date - {AS_OF} AS DOUBLE) / 30.44::DOUBLE", 1)} END
      AS months_remaining,
    c.effective_start_date, c.effective_end_date, c.is_current, {RUN_TS} AS _gold_load_ts
  FROM silver_contracts c
  LEFT JOIN (SELECT * FROM silver_plant_master WHERE is_current) p ON c.plant_id = p.plant_id
),
gold_fact_generation AS (
  SELECT r.reading_id, r.plant_id, d.plant_key, d.contract_id, d.client_name, r.reading_timestamp,
    r.reading_date, r.reading_year, r.reading_month, r.reading_hour, r.mw_output, r.energy_mwh,
    {rnd("d.installed_capacity_mw * 3.0::DOUBLE", 4)} AS theoretical_mwh,
    {rnd("d.contracted_capacity_mw * 3.0::DOUBLE", 4)} AS contracted_mwh,
    r.load_factor_pct, r.load_profile, r.heat_rate_btu_kwh, r.fuel_consumed_mscf, r.frequency_hz,
    r.voltage_kv, r.status, r.is_available,
    {rnd("r.energy_mwh * d.tariff_usd_per_mwh", 2)} AS billed_revenue_estimate_usd,
    {RUN_TS} AS _gold_load_ts
  FROM silver_plant_readings r LEFT JOIN gold_dim_plants d ON r.plant_id = d.plant_id
),
monthly_fuel AS (
  SELECT plant_id, {ym("delivery_date")} AS delivery_ym, {xsum("volume_mscf")} AS total_fuel_mscf,
    {xsum("total_cost_usd")} AS total_fuel_cost_usd, count(*) AS deliveries
  FROM silver_fuel_deliveries GROUP BY ALL
),
monthly_invoices AS (
  SELECT plant_id, billing_period, {xsum("total_invoice_usd")} AS total_invoice_usd,
    CASE WHEN bool_or(payment_status = 'Outstanding') THEN 'Outstanding'
         WHEN bool_and(payment_status = 'Paid') THEN 'Paid' ELSE 'Unknown' END AS payment_status
  FROM silver_invoices GROUP BY ALL
),
monthly_gen AS (
  SELECT plant_id, plant_key, contract_id, client_name, reading_year, reading_month,
    {ym("reading_date")} AS reading_ym,
    {xsum("energy_mwh")} AS total_energy_mwh, {xsum("theoretical_mwh")} AS total_theoretical_mwh,
    {xsum("contracted_mwh")} AS total_contracted_mwh, sum(is_available) AS av, count(reading_id) AS n,
    {xavg("load_factor_pct")} AS avg_load_factor_pct, {xavg("heat_rate_btu_kwh")} AS avg_heat_rate_btu_kwh,
    {xsum("billed_revenue_estimate_usd")} AS estimated_revenue_usd
  FROM gold_fact_generation GROUP BY ALL
),
gold_fact_monthly_performance AS (
  SELECT g.plant_id, g.plant_key, g.contract_id, g.client_name, g.reading_year, g.reading_month,
    g.reading_ym, g.total_energy_mwh, g.total_theoretical_mwh, g.total_contracted_mwh,
    {rnd("g.av / NULLIF(g.n, 0) * 100", 2)} AS availability_factor_pct,
    {rnd("g.total_energy_mwh / NULLIF(g.total_theoretical_mwh, 0) * 100", 2)} AS capacity_factor_pct,
    {rnd("g.total_energy_mwh / NULLIF(g.total_contracted_mwh, 0) * 100", 2)} AS contracted_delivery_pct,
    g.avg_load_factor_pct, g.avg_heat_rate_btu_kwh, g.estimated_revenue_usd, i.total_invoice_usd,
    i.payment_status, f.total_fuel_mscf, f.total_fuel_cost_usd,
    CASE WHEN g.total_energy_mwh > 0 THEN {rnd("f.total_fuel_cost_usd / g.total_energy_mwh", 2)} END
      AS fuel_cost_per_mwh,
    {RUN_TS} AS _gold_load_ts
  FROM monthly_gen g
  LEFT JOIN monthly_fuel f ON g.plant_id = f.plant_id AND g.reading_ym = f.delivery_ym
  LEFT JOIN monthly_invoices i ON g.plant_id = i.plant_id AND g.reading_ym = i.billing_period
)
"""


def _q(select: str) -> str:
    return LAYERS + select


SILVER_PLANT_MASTER = _q("SELECT * FROM silver_plant_master")
SILVER_CONTRACTS = _q("SELECT * FROM silver_contracts")
SILVER_PLANT_READINGS = _q("SELECT * FROM silver_plant_readings")
SILVER_EQUIPMENT_ALARMS = _q("SELECT * FROM silver_equipment_alarms")
SILVER_INVOICES = _q("SELECT * FROM silver_invoices")
SILVER_FUEL_DELIVERIES = _q("SELECT * FROM silver_fuel_deliveries")
DQ_QUARANTINE_ALL = _q("SELECT * FROM dq_quarantine")
GOLD_DIM_PLANTS = _q("SELECT * FROM gold_dim_plants")
GOLD_DIM_CONTRACTS = _q("SELECT * FROM gold_dim_contracts")
GOLD_FACT_GENERATION = _q("SELECT * FROM gold_fact_generation")
GOLD_FACT_MONTHLY_PERFORMANCE = _q("SELECT * FROM gold_fact_monthly_performance")
MONTHLY_FUEL = _q("SELECT * FROM monthly_fuel")

SCD2_INITIAL_LOAD = _q(f"""
SELECT plant_id, {PLANT_VALUES}, _row_hash, {skey("plant_id", "snapshot_date")} AS skey,
  snapshot_date AS effective_start_date, DATE '9999-12-31' AS effective_end_date, true AS is_current,
  {load_ts("snapshot_date")} AS _silver_load_ts
FROM (SELECT *, {md5_of(PLANT_TRACKED)} AS _row_hash FROM pm_clean
      WHERE snapshot_date = (SELECT min(snapshot_date) FROM erp_plant_master))
""")

PLANT_ROW_HASH = f"""
SELECT plant_id, snapshot_date, {md5_of(PLANT_TRACKED)} AS _row_hash FROM (
  SELECT plant_id, {initcap("plant_name")} AS plant_name, location,
    CASE WHEN region IS NULL OR trim(region) = '' THEN 'Ghana' ELSE region END AS region,
    installed_capacity_mw,
    CASE WHEN available_capacity_mw > installed_capacity_mw THEN installed_capacity_mw
         ELSE available_capacity_mw END AS available_capacity_mw,
    fuel_type, client_id, client_name, {pdate("last_upgrade_date")} AS last_upgrade_date, snapshot_date
  FROM erp_plant_master WHERE plant_id IS NOT NULL)
"""

PLANT_CHANGES_BETWEEN_SNAPSHOTS = _q("""
SELECT plant_id, effective_start_date AS snapshot_date,
  CASE WHEN lag(_row_hash) OVER w IS NULL THEN 'new' ELSE 'changed' END AS change_type,
  lag(_row_hash) OVER w AS old_hash, _row_hash AS new_hash
FROM silver_plant_master WINDOW w AS (PARTITION BY plant_id ORDER BY effective_start_date)
""")

CONTRACT_RULE_SPLIT = _q("""
SELECT contract_id, plant_id, snapshot_date, tariff_usd_per_mwh, contract_start_date, dq_reason,
  dq_reason IS NULL AS is_clean
FROM ct_tag
""")

CHECK_CAPACITY = _q("""
SELECT 'raw' AS stage, plant_id, snapshot_date AS snapshot_or_start, NULL::VARCHAR AS skey,
  available_capacity_mw, installed_capacity_mw
FROM erp_plant_master WHERE available_capacity_mw > installed_capacity_mw
UNION ALL
SELECT 'history', plant_id, effective_start_date, skey, available_capacity_mw, installed_capacity_mw
FROM silver_plant_master WHERE available_capacity_mw > installed_capacity_mw
""")


def _integrity(table: str, key: str, name: str) -> str:
    return f"""
SELECT '{name}' AS table_name, check_name, violations, keys FROM (
  SELECT
    (SELECT count(DISTINCT {key}) FROM {table}) AS keys,
    (SELECT count(*) FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) FILTER (WHERE is_current) > 1)) AS multiple_current,
    (SELECT count(*) FROM (SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) FILTER (WHERE is_current) = 0)) AS no_current,
    (SELECT count(DISTINCT a.{key}) FROM {table} a JOIN {table} b ON a.{key} = b.{key} AND a.skey <> b.skey
       AND a.effective_start_date < b.effective_end_date AND b.effective_start_date < a.effective_end_date) AS overlap,
    (SELECT count(DISTINCT {key}) FROM (
       SELECT {key}, effective_end_date, lead(effective_start_date) OVER (PARTITION BY {key} ORDER BY effective_start_date, effective_end_date) AS nxt
       FROM {table}) WHERE nxt IS NOT NULL AND effective_end_date <> nxt) AS gap,
    (SELECT count(*) FROM (SELECT skey FROM {table} GROUP BY skey HAVING count(*) > 1)) AS duplicate_skey
) UNPIVOT (violations FOR check_name IN (multiple_current, no_current, overlap, gap, duplicate_skey))
"""


HISTORY_INTEGRITY_CHECK = _q(
    _integrity("silver_plant_master", "plant_id", "plant_master") + " UNION ALL "
    + _integrity("silver_contracts", "contract_id", "contracts")
)

PLANTS_AS_OF_DATE = _q("""
SELECT plant_id, skey, plant_name, region, installed_capacity_mw, available_capacity_mw, client_id,
  effective_start_date
FROM silver_plant_master
WHERE effective_start_date <= DATE '2024-06-15' AND DATE '2024-06-15' < effective_end_date
""")

TARIFF_CHANGE_LOG = _q(f"""
SELECT contract_id, changed_on, old_tariff, new_tariff,
  {rnd("(new_tariff - old_tariff) / NULLIF(old_tariff, 0) * 100", 2)} AS change_pct
FROM (SELECT contract_id, effective_start_date AS changed_on,
        lag(tariff_usd_per_mwh) OVER (PARTITION BY contract_id ORDER BY effective_start_date) AS old_tariff,
        tariff_usd_per_mwh AS new_tariff FROM silver_contracts)
WHERE old_tariff IS NOT NULL AND old_tariff IS DISTINCT FROM new_tariff
""")

VANISHED_KEYS = _q("""
SELECT p.plant_id, s.last_seen_snapshot
FROM (SELECT plant_id FROM silver_plant_master WHERE is_current) p
JOIN (SELECT plant_id, max(snapshot_date) AS last_seen_snapshot FROM erp_plant_master
      WHERE plant_id IS NOT NULL GROUP BY plant_id) s ON p.plant_id = s.plant_id
WHERE s.last_seen_snapshot < (SELECT max(snapshot_date) FROM erp_plant_master)
""")

VERSION_COUNTS = _q("""
SELECT 'plant_master' AS table_name, count(*) AS total_versions, count(*) FILTER (WHERE is_current) AS current_versions,
  count(*) FILTER (WHERE NOT is_current) AS historical_versions, NULL::BIGINT AS active, NULL::BIGINT AS not_active
FROM silver_plant_master
UNION ALL
SELECT 'contracts', count(*), count(*) FILTER (WHERE is_current), count(*) FILTER (WHERE NOT is_current),
  (SELECT count(*) FILTER (WHERE contract_status = 'Active') FROM gold_dim_contracts),
  (SELECT count(*) FILTER (WHERE contract_status <> 'Active') FROM gold_dim_contracts)
FROM silver_contracts
""")

QUARANTINE_MONITOR = _q("""
SELECT dq_source, dq_reason, snapshot_date AS run_date, count(*) AS rejects FROM dq_quarantine GROUP BY ALL
""")

EXPIRING_CONTRACTS = _q("""
SELECT contract_key, contract_id, plant_id, client_id, contract_end_date, months_remaining, tariff_usd_per_mwh
FROM gold_dim_contracts WHERE is_current AND months_remaining IS NOT NULL AND months_remaining <= 12
""")

CONTRACT_AUDIT_LISTING = _q("""
SELECT row_number() OVER (ORDER BY contract_id, is_current, effective_start_date) AS position,
  contract_id, client_name, tariff_usd_per_mwh, contract_status, is_current, effective_start_date
FROM gold_dim_contracts
""")

CURRENT_PLANTS_PREVIEW = _q("""
SELECT row_number() OVER (ORDER BY plant_id) AS position, plant_id, plant_name, region, installed_capacity_mw,
  available_capacity_mw, contract_id
FROM gold_dim_plants ORDER BY plant_id LIMIT 20
""")

CLIENT_PORTFOLIO = _q(f"""
SELECT client_id, count(*) AS plants, {xsum("installed_capacity_mw")} AS installed_mw,
  {xsum("contracted_capacity_mw")} AS contracted_mw,
  {xsum("annual_contracted_revenue_usd")} AS annual_contracted_revenue_usd,
  {xavg("tariff_usd_per_mwh")} AS mean_tariff
FROM gold_dim_plants GROUP BY client_id
""")

CHECK_ORPHANS = _q("""
SELECT 'plant_without_contract' AS check_name, count(*) AS checked,
  count(*) FILTER (WHERE contract_id IS NULL) AS violations FROM gold_dim_plants
UNION ALL
SELECT 'reading_without_plant_key', count(*), count(*) FILTER (WHERE plant_key IS NULL) FROM gold_fact_generation
""")

DAILY_PLANT_ENERGY = _q(f"""
SELECT plant_id, reading_date, {xsum("energy_mwh")} AS energy_mwh, count(*) AS readings,
  CAST(sum(is_available) AS BIGINT) AS available_readings, max(mw_output) AS max_mw
FROM silver_plant_readings WHERE plant_id IS NOT NULL AND reading_date IS NOT NULL GROUP BY ALL
""")

ROLLING_30D_ENERGY = _q(f"""
SELECT plant_id, reading_date, energy_mwh,
  CAST(sum(CAST(round_even(energy_mwh * 1000000.0, 0) AS BIGINT)) OVER w AS DOUBLE) / 1000000.0 AS rolling_30d_mwh,
  CAST(count(*) OVER w AS INTEGER) AS days_with_data
FROM (SELECT plant_id, reading_date, {xsum("energy_mwh")} AS energy_mwh
      FROM silver_plant_readings WHERE plant_id IS NOT NULL AND reading_date IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY plant_id ORDER BY reading_date RANGE BETWEEN INTERVAL 29 DAY PRECEDING AND CURRENT ROW)
""")

HOURLY_OUTPUT_PROFILE = _q(f"""
SELECT plant_id, reading_hour, {xavg("mw_output")} AS mean_mw, count(*) AS readings
FROM silver_plant_readings
WHERE plant_id IS NOT NULL AND reading_hour IS NOT NULL AND mw_output IS NOT NULL GROUP BY ALL
""")

LOAD_PROFILE_COUNTS = _q("""
SELECT plant_id, load_profile, count(*) AS readings FROM silver_plant_readings GROUP BY ALL
""")

READING_QUALITY = _q("""
SELECT count(*) AS total_readings, count(*) FILTER (WHERE heat_rate_btu_kwh IS NULL) AS null_heat_rate,
  count(*) FILTER (WHERE is_available = 0) AS offline_readings,
  count(*) FILTER (WHERE is_available = 0) / NULLIF(count(*), 0) * 100 AS offline_pct
FROM silver_plant_readings
""")

READING_GAP_REPORT = _q("""
SELECT plant_id, reading_date, CAST(covered AS INTEGER) AS covered_slots,
  CAST(8 - covered AS INTEGER) AS missing_slots,
  CAST((SELECT min(s) FROM unnest(range(0, 24, 3)) t(s) WHERE s NOT IN (SELECT unnest(hours))) AS INTEGER)
    AS first_missing_hour
FROM (
  SELECT d.plant_id, d.reading_date, coalesce(len(c.hours), 0) AS covered, coalesce(c.hours, []) AS hours
  FROM (SELECT plant_id, unnest(generate_series(min(reading_date), max(reading_date), INTERVAL 1 DAY))::DATE AS reading_date
        FROM silver_plant_readings WHERE plant_id IS NOT NULL AND reading_date IS NOT NULL GROUP BY plant_id) d
  LEFT JOIN (SELECT plant_id, reading_date, list(DISTINCT hour(reading_timestamp)) AS hours
             FROM silver_plant_readings
             WHERE plant_id IS NOT NULL AND reading_date IS NOT NULL
               AND reading_timestamp = date_trunc('hour', reading_timestamp) AND hour(reading_timestamp) % 3 = 0
             GROUP BY ALL) c
  ON d.plant_id = c.plant_id AND d.reading_date = c.reading_date
) WHERE covered < 8
""")

READING_DUPLICATES = """
SELECT reading_id, count(*) AS copies, count(DISTINCT export_file) AS files, min(export_file) AS first_export,
  max(export_file) AS last_export,
  count(DISTINCT (plant_id, reading_timestamp, mw_output, fuel_consumed_mscf, heat_rate_btu_kwh, load_factor_pct,
                  frequency_hz, voltage_kv, status)) = 1 AS identical
FROM scada_plant_hourly GROUP BY reading_id HAVING count(*) > 1
"""

HISTORICAL_TARIFF_PRICING = _q(f"""
SELECT r.reading_id, r.plant_id, r.reading_timestamp, r.energy_mwh, c.contract_id, c.tariff_usd_per_mwh,
  {rnd("r.energy_mwh * c.tariff_usd_per_mwh", 2)} AS revenue_usd
FROM silver_plant_readings r
LEFT JOIN (
  SELECT DISTINCT ON (d.plant_id, d.reading_date) d.plant_id, d.reading_date, v.contract_id, v.tariff_usd_per_mwh
  FROM (SELECT DISTINCT plant_id, reading_date FROM silver_plant_readings) d
  JOIN silver_contracts v ON v.plant_id = d.plant_id
   AND v.effective_start_date <= d.reading_date AND d.reading_date < v.effective_end_date
   AND v.contract_start_date <= d.reading_date AND d.reading_date <= v.contract_end_date
  ORDER BY d.plant_id, d.reading_date, v.contract_start_date DESC, v.contract_id DESC
) c ON r.plant_id = c.plant_id AND r.reading_date = c.reading_date
""")

CHECK_AGAINST_INSTALLED = _q("""
SELECT 'reading' AS kind, r.reading_id AS record_id, r.plant_id, r.mw_output AS value_mw, p.installed_capacity_mw,
  r.mw_output - p.installed_capacity_mw AS excess_mw
FROM silver_plant_readings r JOIN (SELECT * FROM silver_plant_master WHERE is_current) p ON r.plant_id = p.plant_id
WHERE r.mw_output > p.installed_capacity_mw
UNION ALL
SELECT 'contract', c.contract_id, c.plant_id, c.contracted_capacity_mw, p.installed_capacity_mw,
  c.contracted_capacity_mw - p.installed_capacity_mw
FROM silver_contracts c JOIN (SELECT * FROM silver_plant_master WHERE is_current) p ON c.plant_id = p.plant_id
WHERE c.is_current AND c.contracted_capacity_mw > p.installed_capacity_mw
""")

FACT_TOTALS = _q(f"""
SELECT count(*) AS readings, {xsum("energy_mwh")} AS total_energy_mwh, min(reading_date) AS first_date,
  max(reading_date) AS last_date, count(*) FILTER (WHERE plant_key IS NULL) AS null_plant_keys
FROM gold_fact_generation
""")

PLANT_SUMMARY = _q(f"""
SELECT plant_id, {xavg("availability_factor_pct")} AS avg_availability_pct,
  {xavg("capacity_factor_pct")} AS avg_capacity_factor_pct, {xsum("total_energy_mwh")} AS total_mwh,
  {xsum("total_invoice_usd")} AS total_billed_usd
FROM gold_fact_monthly_performance GROUP BY plant_id
""")

REVENUE_PER_MWH = _q(f"""
SELECT plant_id, plant_key, reading_ym, total_energy_mwh, total_invoice_usd,
  CASE WHEN total_energy_mwh > 0 THEN {rnd("total_invoice_usd / total_energy_mwh", 2)} END AS revenue_per_mwh
FROM gold_fact_monthly_performance
""")

QUARTERLY_AVAILABILITY = _q(f"""
SELECT plant_id, reading_year, reading_quarter, readings,
  {rnd("av / NULLIF(readings, 0) * 100", 2)} AS availability_factor_pct,
  {rnd("e / NULLIF(c, 0) * 100", 2)} AS contracted_delivery_pct
FROM (SELECT plant_id, reading_year, CAST((reading_month - 1) // 3 + 1 AS INTEGER) AS reading_quarter,
        count(*) AS readings, sum(is_available) AS av, {xsum("energy_mwh")} AS e, {xsum("contracted_mwh")} AS c
      FROM gold_fact_generation WHERE reading_date IS NOT NULL GROUP BY ALL)
""")

HEAT_RATE_DEVIATION = _q("""
SELECT plant_id, reading_year, avg_heat_rate, fleet_avg_heat_rate, deviation,
  CAST(rank() OVER (PARTITION BY reading_year ORDER BY abs(deviation) DESC) AS INTEGER) AS deviation_rank
FROM (
  SELECT plant_id, reading_year, CAST(s AS DOUBLE) / (n * 1000000.0) AS avg_heat_rate,
    CAST(sum(s) OVER (PARTITION BY reading_year) AS DOUBLE) / (sum(n) OVER (PARTITION BY reading_year) * 1000000.0)
      AS fleet_avg_heat_rate,
    CAST(s AS DOUBLE) / (n * 1000000.0)
      - CAST(sum(s) OVER (PARTITION BY reading_year) AS DOUBLE) / (sum(n) OVER (PARTITION BY reading_year) * 1000000.0)
      AS deviation
  FROM (SELECT plant_id, reading_year, sum(CAST(round_even(heat_rate_btu_kwh * 1000000.0, 0) AS BIGINT)) AS s,
          count(*) AS n
        FROM gold_fact_generation
        WHERE plant_id IS NOT NULL AND reading_year IS NOT NULL AND heat_rate_btu_kwh IS NOT NULL GROUP BY ALL))
""")

REGIONAL_CAPACITY_RANKING = _q("""
SELECT d.region, m.reading_ym, m.plant_id, m.capacity_factor_pct,
  CAST(rank() OVER (PARTITION BY d.region, m.reading_ym ORDER BY m.capacity_factor_pct DESC) AS INTEGER) AS region_rank
FROM gold_fact_monthly_performance m JOIN gold_dim_plants d ON m.plant_id = d.plant_id
WHERE m.reading_ym IS NOT NULL AND m.capacity_factor_pct IS NOT NULL
""")

CHECK_ALARM_ORDER = """
SELECT alarm_id, plant_id, alarm_timestamp AT TIME ZONE 'UTC' AS alarm_timestamp,
  resolved_timestamp AT TIME ZONE 'UTC' AS resolved_timestamp,
  CAST(floor((epoch_us(alarm_timestamp) - epoch_us(resolved_timestamp)) / 60000000) AS BIGINT) AS minutes_early,
  export_file
FROM scada_equipment_alarms WHERE resolved_timestamp < alarm_timestamp
"""

PLANT_ALARM_DOWNTIME_MONTHLY = _q(f"""
SELECT plant_id, alarm_year, alarm_month, count(*) AS alarms,
  count(*) FILTER (WHERE severity = 'CRITICAL') AS critical_alarms,
  count(*) FILTER (WHERE severity = 'WARNING') AS warning_alarms,
  count(*) FILTER (WHERE severity = 'INFO') AS info_alarms,
  count(*) FILTER (WHERE severity = 'UNKNOWN') AS unknown_alarms,
  coalesce({xsum("downtime_hrs")}, 0.0) AS downtime_hrs
FROM silver_equipment_alarms GROUP BY ALL
""")

EQUIPMENT_ALARM_STATS = _q(f"""
SELECT equipment_id, max(plant_id) AS plant_id, count(*) AS alarms,
  count(*) FILTER (WHERE severity = 'CRITICAL') AS critical_alarms,
  {xavg("CAST(duration_minutes AS DOUBLE)")} AS mean_duration_min, max(duration_minutes) AS max_duration_min,
  min(alarm_timestamp) AS first_alarm, max(alarm_timestamp) AS last_alarm,
  CASE WHEN count(*) > 1 THEN (epoch_us(max(alarm_timestamp)) - epoch_us(min(alarm_timestamp))) / 60000000.0
    / (count(*) - 1) END AS mean_minutes_between
FROM (SELECT DISTINCT ON (alarm_id) * FROM silver_equipment_alarms) GROUP BY equipment_id
""")

MERGED_CRITICAL_DOWNTIME = _q("""
SELECT plant_id, min(alarm_timestamp) AS outage_start, max(resolved_timestamp) AS outage_end,
  count(DISTINCT alarm_id) AS alarms,
  (epoch_us(max(resolved_timestamp)) - epoch_us(min(alarm_timestamp))) / 3600000000.0 AS outage_hours
FROM (
  SELECT *, sum(CASE WHEN reach IS NULL OR alarm_timestamp > reach THEN 1 ELSE 0 END)
      OVER (PARTITION BY plant_id ORDER BY alarm_timestamp, resolved_timestamp, alarm_id) AS grp
  FROM (
    SELECT *, max(resolved_timestamp) OVER (PARTITION BY plant_id ORDER BY alarm_timestamp, resolved_timestamp, alarm_id
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM silver_equipment_alarms
    WHERE severity = 'CRITICAL' AND resolved_timestamp > alarm_timestamp))
GROUP BY plant_id, grp
""")

DOWNTIME_VS_OFFLINE = _q(f"""
SELECT coalesce(a.plant_id, r.plant_id) AS plant_id, coalesce(a.ym, r.ym) AS ym,
  coalesce(a.d, 0.0) AS alarm_downtime_hrs, coalesce(r.o, 0.0) AS offline_hours,
  coalesce(r.o, 0.0) - coalesce(a.d, 0.0) AS gap_hrs
FROM (SELECT plant_id, {ym("alarm_date")} AS ym, {xsum("downtime_hrs")} AS d FROM silver_equipment_alarms
      WHERE plant_id IS NOT NULL AND alarm_date IS NOT NULL GROUP BY ALL) a
FULL JOIN (SELECT plant_id, {ym("reading_timestamp")} AS ym,
             count(*) FILTER (WHERE is_available = 0) * 3.0::DOUBLE AS o
           FROM silver_plant_readings WHERE plant_id IS NOT NULL AND reading_timestamp IS NOT NULL GROUP BY ALL) r
  ON a.plant_id = r.plant_id AND a.ym = r.ym
""")

APPROX_ALARMING_EQUIPMENT = _q("""
SELECT plant_id, alarm_year, alarm_month, count(*) AS alarms,
  CAST(count(DISTINCT equipment_id) AS DOUBLE) AS equipment_estimate
FROM silver_equipment_alarms GROUP BY ALL
""")

FUEL_DELIVERY_VALIDATION = f"""
SELECT delivery_id, plant_id, delivery_date, volume_mscf, unit_cost_usd_mscf, total_cost_usd, export_file, issues
FROM (SELECT *, list_filter([
    CASE WHEN NOT coalesce({iso_ok("delivery_date")}, false) THEN 'bad_date' END,
    CASE WHEN volume_mscf IS NULL THEN 'null_volume' END,
    CASE WHEN volume_mscf <= 0 THEN 'non_positive_volume' END,
    CASE WHEN total_cost_usd IS NULL THEN 'null_cost' END,
    CASE WHEN total_cost_usd < 0 THEN 'negative_cost' END,
    CASE WHEN abs(total_cost_usd - volume_mscf * unit_cost_usd_mscf) > 0.01 THEN 'cost_mismatch' END
  ], lambda x: x IS NOT NULL) AS issues FROM erp_fuel_deliveries)
WHERE len(issues) > 0
"""

FUEL_BALANCE_MONTHLY = _q(f"""
SELECT coalesce(f.plant_id, r.plant_id) AS plant_id, coalesce(f.delivery_ym, r.ym) AS ym,
  coalesce(f.total_fuel_mscf, 0.0) AS delivered_mscf, coalesce(r.c, 0.0) AS consumed_mscf,
  coalesce(f.total_fuel_mscf, 0.0) - coalesce(r.c, 0.0) AS balance_mscf
FROM (SELECT * FROM monthly_fuel WHERE plant_id IS NOT NULL AND delivery_ym IS NOT NULL) f
FULL JOIN (SELECT plant_id, {ym("reading_timestamp")} AS ym, {xsum("fuel_consumed_mscf")} AS c
           FROM silver_plant_readings WHERE plant_id IS NOT NULL AND reading_timestamp IS NOT NULL GROUP BY ALL) r
  ON f.plant_id = r.plant_id AND f.delivery_ym = r.ym
""")

INVOICE_LIFECYCLE = _q("""
SELECT invoice_id, count(DISTINCT export_file) AS exports, min(export_file) AS first_export,
  max(export_file) AS last_export, arg_min(st, export_file) AS first_status, arg_max(st, export_file) AS last_status,
  min(export_file) FILTER (WHERE st = 'Paid') AS paid_export
FROM i0 GROUP BY invoice_id
""")

INVOICE_ARITHMETIC_CHECK = _q("""
SELECT invoice_id, plant_id, billing_period, capacity_charge_usd, energy_charge_usd, total_invoice_usd,
  total_invoice_usd - capacity_charge_usd - energy_charge_usd AS difference_usd
FROM silver_invoices WHERE abs(total_invoice_usd - capacity_charge_usd - energy_charge_usd) > 0.01
""")

OVERDUE_INVOICES = _q(f"""
SELECT invoice_id, client_id, plant_id, billing_period, total_invoice_usd, invoice_date,
  CAST({AS_OF} - invoice_date AS INTEGER) AS days_outstanding
FROM silver_invoices WHERE is_overdue
""")

BILLED_VS_COLLECTED = _q(f"""
SELECT client_id, invoice_year, invoices, billed_usd, collected_usd, billed_usd - collected_usd AS outstanding_usd,
  {rnd("collected_usd / NULLIF(billed_usd, 0) * 100", 2)} AS collection_pct
FROM (SELECT client_id, CAST(year(invoice_date) AS INTEGER) AS invoice_year, count(*) AS invoices,
        {xsum("total_invoice_usd")} AS billed_usd,
        coalesce({xsum(f"CASE WHEN payment_status = 'Paid' AND payment_date <= {AS_OF} THEN total_invoice_usd END")}, 0.0)
          AS collected_usd
      FROM silver_invoices GROUP BY ALL)
""")

TOP_CLIENTS_BY_BILLING = _q(f"""
SELECT CAST(row_number() OVER (ORDER BY billed_usd DESC NULLS LAST, client_id) AS INTEGER) AS position,
  client_id, billed_usd, invoices
FROM (SELECT client_id, {xsum("total_invoice_usd")} AS billed_usd, count(*) AS invoices FROM silver_invoices
      WHERE client_id IS NOT NULL AND year(invoice_date) = 2024 GROUP BY client_id)
ORDER BY billed_usd DESC NULLS LAST, client_id LIMIT 10
""")

BILLING_PERIOD_GAPS = _q(f"""
SELECT m.plant_id, m.ym, coalesce(b.n, 0) AS invoices, CASE WHEN coalesce(b.n, 0) = 0 THEN 'missing' ELSE 'duplicate' END AS issue
FROM (SELECT plant_id, strftime(unnest(generate_series(date_trunc('month', min(reading_timestamp)),
                                                       date_trunc('month', max(reading_timestamp)), INTERVAL 1 MONTH)), '%Y-%m') AS ym
      FROM silver_plant_readings WHERE plant_id IN (SELECT plant_id FROM gold_dim_plants) AND reading_timestamp IS NOT NULL
      GROUP BY plant_id) m
LEFT JOIN (SELECT plant_id, billing_period, count(*) AS n FROM silver_invoices GROUP BY ALL) b
  ON m.plant_id = b.plant_id AND m.ym = b.billing_period
WHERE coalesce(b.n, 0) <> 1
""")

INVOICE_RECONCILIATION = _q(f"""
SELECT j.plant_id, j.ym, coalesce(j.n, 0) AS invoices, j.billed_mwh, j.invoiced_usd, j.metered_mwh,
  j.billed_mwh - j.metered_mwh AS mwh_gap,
  {rnd("j.billed_mwh * d.tariff_usd_per_mwh + 1000.0::DOUBLE * d.contracted_capacity_mw", 2)} AS expected_usd,
  j.invoiced_usd - {rnd("j.billed_mwh * d.tariff_usd_per_mwh + 1000.0::DOUBLE * d.contracted_capacity_mw", 2)}
    AS invoice_gap_usd
FROM (
  SELECT coalesce(i.plant_id, g.plant_id) AS plant_id, coalesce(i.ym, g.ym) AS ym, i.n, i.billed_mwh,
    i.invoiced_usd, g.metered_mwh
  FROM (SELECT plant_id, billing_period AS ym, count(*) AS n, {xsum("energy_delivered_mwh")} AS billed_mwh,
          {xsum("total_invoice_usd")} AS invoiced_usd
        FROM silver_invoices WHERE plant_id IS NOT NULL AND billing_period IS NOT NULL GROUP BY ALL) i
  FULL JOIN (SELECT plant_id, {ym("reading_date")} AS ym, {xsum("energy_mwh")} AS metered_mwh
             FROM gold_fact_generation WHERE plant_id IS NOT NULL AND reading_date IS NOT NULL GROUP BY ALL) g
    ON i.plant_id = g.plant_id AND i.ym = g.ym
) j LEFT JOIN gold_dim_plants d ON j.plant_id = d.plant_id
""")

HIGH_WATERMARK = f"""
SELECT 'scada_plant_hourly' AS table_name, 'reading_timestamp' AS watermark_column,
  strftime(max(reading_timestamp AT TIME ZONE 'UTC'), '%Y-%m-%d %H:%M:%S') AS high_watermark,
  count(*) AS rows, count(*) FILTER (WHERE reading_timestamp IS NULL) AS null_values FROM scada_plant_hourly
UNION ALL
SELECT 'scada_equipment_alarms', 'alarm_timestamp',
  strftime(max(alarm_timestamp AT TIME ZONE 'UTC'), '%Y-%m-%d %H:%M:%S'), count(*),
  count(*) FILTER (WHERE alarm_timestamp IS NULL) FROM scada_equipment_alarms
UNION ALL
SELECT 'erp_invoices', 'invoice_date', strftime(max({pdate("invoice_date")}), '%Y-%m-%d'), count(*),
  count(*) FILTER (WHERE {pdate("invoice_date")} IS NULL) FROM erp_invoices
UNION ALL
SELECT 'erp_fuel_deliveries', 'delivery_date', strftime(max({pdate("delivery_date")}), '%Y-%m-%d'), count(*),
  count(*) FILTER (WHERE {pdate("delivery_date")} IS NULL) FROM erp_fuel_deliveries
"""


def _bad_dates(table: str, column: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value, count(*) AS rows "
            f"FROM {table} WHERE {column} IS NOT NULL AND NOT coalesce({iso_ok(column)}, false) GROUP BY ALL")


UNPARSEABLE_DATES = " UNION ALL ".join([
    _bad_dates("erp_plant_master", "commissioning_date"), _bad_dates("erp_plant_master", "last_upgrade_date"),
    _bad_dates("erp_contracts", "contract_start_date"), _bad_dates("erp_contracts", "contract_end_date"),
    _bad_dates("erp_invoices", "invoice_date"), _bad_dates("erp_invoices", "payment_date"),
    _bad_dates("erp_fuel_deliveries", "delivery_date"),
])


def _score(table: str, rules: list[tuple[str, str]], source: str | None = None) -> str:
    cols = ", ".join(f"count(*) FILTER (WHERE coalesce({p}, false)) AS {r}" for r, p in rules)
    names = ", ".join(r for r, _ in rules)
    return (f"SELECT '{table}' AS table_name, rule, violations, rows FROM (SELECT count(*) AS rows, {cols} "
            f"FROM {source or table}) UNPIVOT (violations FOR rule IN ({names}))")


FEED_QUALITY_SCORECARD = " UNION ALL ".join([
    _score("scada_plant_hourly", [
        ("negative_output", "mw_output < 0"), ("null_output", "mw_output IS NULL"),
        ("heat_rate_out_of_range", "heat_rate_btu_kwh IS NOT NULL AND NOT heat_rate_btu_kwh BETWEEN 7000 AND 15000"),
        ("frequency_out_of_range", "NOT frequency_hz BETWEEN 48 AND 52"),
        ("null_plant_id", "plant_id IS NULL"), ("null_timestamp", "reading_timestamp IS NULL"),
        ("orphan_plant", "plant_id IS NOT NULL AND plant_id NOT IN (SELECT plant_id FROM erp_plant_master WHERE plant_id IS NOT NULL)"),
    ]),
    _score("scada_equipment_alarms", [
        ("unknown_severity", "severity IS NULL OR upper(severity) NOT IN ('CRITICAL', 'WARNING', 'INFO')"),
        ("resolved_before_raised", "resolved_timestamp < alarm_timestamp"),
        ("null_duration", "duration_minutes IS NULL"),
    ]),
    _score("erp_plant_master", [
        ("null_plant_id", "plant_id IS NULL"),
        ("available_over_installed", "available_capacity_mw > installed_capacity_mw"),
        ("blank_region", "region IS NULL OR trim(region) = ''"),
    ]),
    _score("erp_contracts", [
        ("null_contract_id", "contract_id IS NULL"), ("negative_tariff", "tariff_usd_per_mwh < 0"),
        ("null_tariff", "tariff_usd_per_mwh IS NULL"),
    ]),
    _score("erp_invoices", [
        ("unknown_payment_status", "payment_status IS NULL OR upper(payment_status) NOT IN ('PAID', 'OUTSTANDING')"),
        ("total_mismatch", "abs(total_invoice_usd - (capacity_charge_usd + energy_charge_usd)) > 0.01"),
    ]),
    _score("erp_fuel_deliveries", [
        ("negative_cost", "total_cost_usd < 0"), ("null_cost", "total_cost_usd IS NULL"),
        ("non_positive_volume", "volume_mscf <= 0"), ("null_volume", "volume_mscf IS NULL"),
    ]),
])

TABLE_ROW_COUNTS = _q("""
SELECT 'raw' AS layer, 'scada_plant_hourly' AS table_name, (SELECT count(*) FROM scada_plant_hourly) AS row_count
UNION ALL SELECT 'raw', 'scada_equipment_alarms', (SELECT count(*) FROM scada_equipment_alarms)
UNION ALL SELECT 'raw', 'erp_plant_master', (SELECT count(*) FROM erp_plant_master)
UNION ALL SELECT 'raw', 'erp_contracts', (SELECT count(*) FROM erp_contracts)
UNION ALL SELECT 'raw', 'erp_invoices', (SELECT count(*) FROM erp_invoices)
UNION ALL SELECT 'raw', 'erp_fuel_deliveries', (SELECT count(*) FROM erp_fuel_deliveries)
UNION ALL SELECT 'silver', 'plant_master', (SELECT count(*) FROM silver_plant_master)
UNION ALL SELECT 'silver', 'contracts', (SELECT count(*) FROM silver_contracts)
UNION ALL SELECT 'silver', 'plant_readings', (SELECT count(*) FROM silver_plant_readings)
UNION ALL SELECT 'silver', 'equipment_alarms', (SELECT count(*) FROM silver_equipment_alarms)
UNION ALL SELECT 'silver', 'invoices', (SELECT count(*) FROM silver_invoices)
UNION ALL SELECT 'silver', 'fuel_deliveries', (SELECT count(*) FROM silver_fuel_deliveries)
UNION ALL SELECT 'silver', 'dq_quarantine', (SELECT count(*) FROM dq_quarantine)
UNION ALL SELECT 'gold', 'dim_plants', (SELECT count(*) FROM gold_dim_plants)
UNION ALL SELECT 'gold', 'dim_contracts', (SELECT count(*) FROM gold_dim_contracts)
UNION ALL SELECT 'gold', 'fact_generation', (SELECT count(*) FROM gold_fact_generation)
UNION ALL SELECT 'gold', 'fact_monthly_performance', (SELECT count(*) FROM gold_fact_monthly_performance)
""")

# Strict high-water-mark loads, replayed batch by batch with a window over batches.
_STRICT = """
WITH b AS (SELECT {batch} AS batch, max({value}) AS bmax FROM {src} s GROUP BY 1),
m AS (SELECT batch, max(bmax) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM b)
SELECT s.*, m.wm AS _watermark, (m.wm IS NULL OR coalesce({value} > m.wm, false)) AS _loaded
FROM {src} s JOIN m ON {batch} = m.batch
"""


def _landing(col: str = "export_file") -> str:
    return f"strptime(regexp_extract({col}, '(\\d{{8}})', 1), '%Y%m%d')::DATE"


BRONZE_INGEST = " UNION ALL ".join(
    [f"SELECT '{t}' AS table_name, count(*) FILTER (WHERE _loaded) AS row_count FROM ("
     + _STRICT.format(batch=_landing("s.export_file"), value=v, src=t) + ")"
     for t, v in [("scada_plant_hourly", "s.reading_timestamp"), ("scada_equipment_alarms", "s.alarm_timestamp"),
                  ("erp_invoices", pdate("s.invoice_date")), ("erp_fuel_deliveries", pdate("s.delivery_date"))]]
    + ["SELECT 'erp_plant_master', count(*) FROM erp_plant_master WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_plant_master)",
       "SELECT 'erp_contracts', count(*) FROM erp_contracts WHERE snapshot_date = (SELECT max(snapshot_date) FROM erp_contracts)"]
)

READINGS_INCREMENTAL_BATCHES = LAYERS.replace(
    "SELECT *, (reading_timestamp AT TIME ZONE 'UTC') AS ts, " + MW + " AS mw FROM scada_plant_hourly",
    "SELECT *, (reading_timestamp AT TIME ZONE 'UTC') AS ts, " + MW + " AS mw FROM ("
    + _STRICT.format(batch="s.export_file", value="s.reading_timestamp", src="scada_plant_hourly")
    + ") WHERE _loaded",
) + "SELECT * REPLACE (NULL::TIMESTAMP AS _silver_load_ts) FROM silver_plant_readings"

LATE_ARRIVAL_AUDIT = f"""
WITH t AS ({_STRICT.format(batch="s.export_file", value="s.reading_timestamp", src="scada_plant_hourly")}),
f AS (SELECT reading_id, min(export_file) AS first_loaded FROM t WHERE _loaded GROUP BY 1)
SELECT t.reading_id, t.plant_id, t.export_file, t.reading_timestamp AT TIME ZONE 'UTC' AS reading_timestamp,
  t._watermark AT TIME ZONE 'UTC' AS watermark,
  CASE WHEN t.reading_timestamp IS NULL THEN 'null_time' WHEN f.first_loaded < t.export_file THEN 'resent'
       ELSE 'late' END AS reason
FROM t LEFT JOIN f ON t.reading_id = f.reading_id WHERE NOT t._loaded
"""

READINGS_KEYED_INCREMENTAL = LAYERS.replace(
    "SELECT *, (reading_timestamp AT TIME ZONE 'UTC') AS ts, " + MW + " AS mw FROM scada_plant_hourly",
    "SELECT *, (reading_timestamp AT TIME ZONE 'UTC') AS ts, " + MW + " AS mw FROM (SELECT DISTINCT ON (reading_id) * "
    "FROM scada_plant_hourly ORDER BY reading_id, export_file)",
) + "SELECT * REPLACE (NULL::TIMESTAMP AS _silver_load_ts) FROM silver_plant_readings"

FUEL_KEYED_INCREMENTAL = LAYERS.replace(
    "FROM erp_fuel_deliveries)",
    "FROM (SELECT DISTINCT ON (delivery_id) * FROM erp_fuel_deliveries ORDER BY delivery_id, export_file))",
) + "SELECT * REPLACE (NULL::TIMESTAMP AS _silver_load_ts) FROM silver_fuel_deliveries"

INVOICES_KEYED_UPSERT = _q("SELECT * REPLACE (NULL::TIMESTAMP AS _silver_load_ts) FROM silver_invoices")


CONTRACT_CHANGES_BETWEEN_SNAPSHOTS = _q("""
SELECT contract_id, effective_start_date,
  CASE WHEN lag(_row_hash) OVER w IS NULL THEN 'new'
       WHEN lag(contract_start_date) OVER w <> contract_start_date THEN 'renewed' ELSE 'changed' END AS change_type,
  lag(contract_start_date) OVER w AS old_term_start, contract_start_date AS new_term_start,
  lag(_row_hash) OVER w AS old_hash, _row_hash AS new_hash
FROM silver_contracts WINDOW w AS (PARTITION BY contract_id ORDER BY effective_start_date)
""")

FUEL_HEAT_RATE_MONTHLY = _q(f"""
SELECT plant_id, reading_ym, fuel_mscf, energy_mwh,
  CASE WHEN energy_mwh > 0 THEN {rnd("fuel_mscf * 1037000.0::DOUBLE / (energy_mwh * 1000.0::DOUBLE)", 1)} END
    AS fuel_heat_rate_btu_kwh,
  sensor_heat_rate_btu_kwh,
  CASE WHEN energy_mwh > 0 THEN {rnd("fuel_mscf * 1037000.0::DOUBLE / (energy_mwh * 1000.0::DOUBLE)", 1)} END
    - sensor_heat_rate_btu_kwh AS difference_btu_kwh
FROM (SELECT plant_id, {ym("reading_timestamp")} AS reading_ym, {xsum("fuel_consumed_mscf")} AS fuel_mscf,
        {xsum("energy_mwh")} AS energy_mwh, {xavg("heat_rate_btu_kwh")} AS sensor_heat_rate_btu_kwh
      FROM silver_plant_readings WHERE plant_id IS NOT NULL AND reading_timestamp IS NOT NULL GROUP BY ALL)
""")

LATEST_READINGS = """(SELECT DISTINCT ON (reading_id) * FROM silver_plant_readings
                      ORDER BY reading_id, export_file DESC)"""

PLANT_AVAILABILITY_BY_HOURS = _q(f"""
SELECT m.plant_id, {ym("m.month")} AS ym, CAST(24 * day(last_day(m.month)) AS INTEGER) AS period_hours,
  CAST(3 * count(s.hours) AS INTEGER) AS reported_hours, coalesce(sum(s.hours), 0.0) AS available_hours,
  coalesce(sum(s.hours), 0.0) / (24 * day(last_day(m.month))) * 100 AS availability_pct
FROM (SELECT plant_id, CAST(unnest(generate_series(date_trunc('month', min(reading_date)), max(reading_date),
                                                   INTERVAL 1 MONTH)) AS DATE) AS month
      FROM {LATEST_READINGS} WHERE plant_id IS NOT NULL AND reading_date IS NOT NULL GROUP BY plant_id) m
LEFT JOIN (SELECT plant_id, reading_date, reading_hour // 3 AS slot, avg(is_available) * 3 AS hours
           FROM {LATEST_READINGS} WHERE plant_id IS NOT NULL AND reading_date IS NOT NULL GROUP BY ALL) s
  ON s.plant_id = m.plant_id AND date_trunc('month', s.reading_date) = m.month
GROUP BY m.plant_id, m.month
""")

RATED_OUTPUT_COMPLIANCE = _q(f"""
SELECT plant_id, ym, count(*) AS readings, count(*) FILTER (WHERE rating IS NULL) AS unrated_readings,
  count(*) FILTER (WHERE mw_output > rating) AS over_readings,
  max(mw_output - rating) FILTER (WHERE mw_output > rating) AS peak_excess_mw
FROM (SELECT plant_id, {ym("reading_date")} AS ym, mw_output,
        (SELECT max(available_capacity_mw) FROM silver_plant_master v WHERE v.plant_id = r.plant_id
           AND effective_start_date <= reading_date AND reading_date < effective_end_date) AS rating
      FROM {LATEST_READINGS} r WHERE plant_id IS NOT NULL AND reading_date IS NOT NULL)
GROUP BY ALL
""")

INVOICE_PRICE_AUDIT = _q(f"""
SELECT invoice_id, contract_id, plant_id, billing_period, tariff_usd_per_mwh, contracted_capacity_mw, charged_usd,
  expected_usd, CASE WHEN abs(charged_usd - expected_usd) <= 0.01 THEN 0.0::DOUBLE ELSE charged_usd - expected_usd END AS overcharge_usd
FROM (SELECT i.invoice_id, i.contract_id, i.plant_id, i.billing_period, v.tariff_usd_per_mwh, v.contracted_capacity_mw,
        energy_charge_usd + capacity_charge_usd AS charged_usd,
        energy_delivered_mwh * v.tariff_usd_per_mwh + 1000.0::DOUBLE * v.contracted_capacity_mw AS expected_usd
      FROM silver_invoices i LEFT JOIN silver_contracts v ON v.contract_id = i.contract_id
        AND v.effective_start_date <= {pdate("(i.billing_period || '-01')")}
        AND {pdate("(i.billing_period || '-01')")} < v.effective_end_date)
""")


def _month_figures(table: str, key: str, date: str, value: str) -> str:
    """Rows (id, plant, month, closed or not, value) of the closed and of the final figures, month by month."""
    landed = "strptime(regexp_extract(export_file, '[0-9]{8}'), '%Y%m%d')"
    return f"""
  SELECT id, plant_id, ym, closed, v FROM (
    SELECT DISTINCT ON (m.ym, t.{key}) t.{key} AS id, plant_id, m.ym, true AS closed, t.{date} AS d, t.{value} AS v
    FROM {table} t JOIN (SELECT DISTINCT {ym(date)} AS ym, date_trunc('month', {date}) + INTERVAL 1 MONTH AS close
                         FROM {table} WHERE {date} IS NOT NULL) m ON {landed} <= m.close
    ORDER BY m.ym, t.{key}, export_file DESC) WHERE plant_id IS NOT NULL AND {ym("d")} = ym
  UNION ALL
  SELECT id, plant_id, {ym("d")}, false, v FROM (
    SELECT DISTINCT ON ({key}) {key} AS id, plant_id, {date} AS d, {value} AS v FROM {table} ORDER BY {key}, export_file DESC)
  WHERE plant_id IS NOT NULL AND d IS NOT NULL"""


MONTHLY_CLOSE_RESTATEMENT = _q(f"""
SELECT plant_id, ym,
  coalesce({xsum("CASE WHEN kind = 'r' AND closed THEN v END")}, 0.0) AS closed_energy_mwh,
  coalesce({xsum("CASE WHEN kind = 'r' AND NOT closed THEN v END")}, 0.0) AS final_energy_mwh,
  coalesce({xsum("CASE WHEN kind = 'f' AND closed THEN v END")}, 0.0) AS closed_fuel_cost_usd,
  coalesce({xsum("CASE WHEN kind = 'f' AND NOT closed THEN v END")}, 0.0) AS final_fuel_cost_usd,
  count(*) FILTER (WHERE kind = 'r' AND late) AS late_readings,
  count(*) FILTER (WHERE kind = 'f' AND late) AS late_deliveries
FROM (SELECT *, NOT closed AND NOT bool_or(closed) OVER (PARTITION BY kind, id, plant_id, ym) AS late FROM (
  SELECT 'r' AS kind, * FROM ({_month_figures("silver_plant_readings", "reading_id", "reading_date", "energy_mwh")})
  UNION ALL
  SELECT 'f', * FROM ({_month_figures("silver_fuel_deliveries", "delivery_id", "delivery_date", "total_cost_usd")})))
GROUP BY plant_id, ym
""")
