"""Reference SQL (DuckDB dialect) for the deterministic reports.

Each constant states, independently of the Spark code, what one report returns, over views
named after the input tables (``landed_lines``, ``tenant_config``, ``phi_members``,
``mask_policies``).  The tests run both and compare the results.  The statements share one
chain of common table expressions that re-derives the layers from the raw lines: record
splitting with a quote-aware pattern, shape-guarded date parsing, the winner ordering and the
ten rules.  Run time and as-of are the defaults, 2026-01-01 00:00:00 UTC.
"""

from __future__ import annotations

# Unquote one CSV field: strip wrapping quotes, undouble inner quotes; empty means NULL.
_FIELD = "NULLIF(CASE WHEN {t} LIKE '\"%\"' AND length({t}) >= 2 THEN replace(substr({t}, 2, length({t}) - 2), '\"\"', '\"') ELSE {t} END, '')"

_RAW_FIELDS = [
    "source_file_tenant_id",
    "mrn",
    "patient_first_name",
    "patient_last_name",
    "date_of_birth",
    "gender",
    "admit_datetime",
    "discharge_datetime",
    "admit_type",
    "department",
    "attending_provider_id",
    "admit_diagnosis_code",
    "discharge_diagnosis_code",
    "discharge_disposition",
    "length_of_stay_days",
]

_BRONZE_FIELDS = ",\n    ".join(
    f"{_FIELD.format(t=f'toks[{i + 1}]')} AS {name}" for i, name in enumerate(_RAW_FIELDS)
)


def _ts(c: str) -> str:
    return f"""CASE
      WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match({c}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({c}, '%d-%m-%Y %H:%M:%S')
      WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d %H:%M')
      WHEN regexp_full_match({c}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') THEN try_strptime({c}, '%d-%m-%Y %H:%M')
    END"""


def _date(c: str) -> str:
    return f"""CASE
      WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match({c}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') THEN CAST(try_strptime({c}, '%d-%m-%Y') AS DATE)
    END"""


_RULES = [
    (1, "Missing or blank MRN", "mrn IS NULL OR mrn = ''"),
    (2, "Invalid gender value", "gender IS NOT NULL AND gender NOT IN ('M', 'F', 'O', 'U')"),
    (3, "Unparseable or missing admit_datetime", "admit_datetime IS NULL"),
    (4, "Unparseable date_of_birth", "date_of_birth_raw IS NOT NULL AND date_of_birth_raw <> '' AND date_of_birth IS NULL"),
    (5, "Future admit_datetime", "admit_datetime > TIMESTAMP '2026-01-01 00:00:00'"),
    (6, "Future date_of_birth", "date_of_birth > DATE '2026-01-01'"),
    (7, "date_of_birth is after admit_datetime", "date_of_birth > CAST(admit_datetime AS DATE)"),
    (8, "discharge_datetime is prior to admit_datetime", "discharge_datetime < admit_datetime"),
    (9, "Invalid admit_diagnosis_code format (ICD-10)", "admit_diagnosis_code <> '' AND NOT regexp_full_match(admit_diagnosis_code, '[A-Z][0-9][0-9A-Z](\\.[0-9A-Z]{1,4})?')"),
    (10, "Invalid discharge_diagnosis_code format (ICD-10)", "discharge_diagnosis_code <> '' AND NOT regexp_full_match(discharge_diagnosis_code, '[A-Z][0-9][0-9A-Z](\\.[0-9A-Z]{1,4})?')"),
]

_ERROR = "concat_ws('; ', " + ", ".join(
    f"CASE WHEN {cond} THEN '{msg}' END" for _, msg, cond in _RULES
) + ")"

_CLEANSED_ORDER = """ingest_ts DESC NULLS LAST, source_path DESC NULLS LAST,
      tenant_name ASC NULLS LAST, source_file_tenant_id ASC NULLS LAST,
      patient_first_name ASC NULLS LAST, patient_last_name ASC NULLS LAST,
      date_of_birth ASC NULLS LAST, date_of_birth_raw ASC NULLS LAST, gender ASC NULLS LAST,
      discharge_datetime ASC NULLS LAST, admit_type ASC NULLS LAST, department ASC NULLS LAST,
      attending_provider_id ASC NULLS LAST, admit_diagnosis_code ASC NULLS LAST,
      discharge_diagnosis_code ASC NULLS LAST, discharge_disposition ASC NULLS LAST,
      length_of_stay_days ASC NULLS LAST"""

_CLEANSED_COLUMNS = """tenant_id, tenant_name, source_file_tenant_id, mrn, patient_first_name,
    patient_last_name, date_of_birth, date_of_birth_raw, gender, admit_datetime,
    discharge_datetime, admit_type, department, attending_provider_id, admit_diagnosis_code,
    discharge_diagnosis_code, discharge_disposition, length_of_stay_days, source_path, ingest_ts"""

_VALID_COLUMNS = """tenant_id, tenant_name, source_file_tenant_id, mrn, patient_first_name,
    patient_last_name, date_of_birth, gender, admit_datetime, discharge_datetime, admit_type,
    department, attending_provider_id, admit_diagnosis_code, discharge_diagnosis_code,
    discharge_disposition, length_of_stay_days, source_path, ingest_ts"""

# The layers, re-derived from the raw lines.
LAYERS_SQL = f"""WITH feeds AS (
  SELECT tenant_id, display_name AS tenant_name, regexp_replace(source_path, '/$', '') AS feed_folder
  FROM tenant_config
  WHERE active_flag = true AND source_type = 'csv_admission'
),
located AS (
  SELECT file_path, line, timezone('UTC', landed_at) AS landed_at,
         regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS file_folder,
         regexp_extract(file_path, '[^/]*$', 0) AS file_name
  FROM landed_lines
),
records AS (
  SELECT f.tenant_id, f.tenant_name, f.feed_folder, l.file_path, l.landed_at,
         regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS toks
  FROM located l JOIN feeds f ON l.file_folder = f.feed_folder
  WHERE suffix(l.file_name, '.txt') AND NOT starts_with(l.file_name, '_')
    AND NOT starts_with(l.file_name, '.') AND NOT regexp_full_match(l.line, '\\s*')
),
bronze AS (
  SELECT tenant_id, tenant_name,
    {_BRONZE_FIELDS},
    file_path AS source_path, TIMESTAMP '2026-01-01 00:00:00' AS ingest_ts,
    landed_at, len(toks) AS field_count, feed_folder
  FROM records
),
cleansed AS (
  SELECT trim(tenant_id, ' ') AS tenant_id, trim(tenant_name, ' ') AS tenant_name,
    trim(source_file_tenant_id, ' ') AS source_file_tenant_id, trim(mrn, ' ') AS mrn,
    trim(patient_first_name, ' ') AS patient_first_name,
    trim(patient_last_name, ' ') AS patient_last_name,
    {_date('date_of_birth')} AS date_of_birth,
    trim(date_of_birth, ' ') AS date_of_birth_raw,
    upper(trim(gender, ' ')) AS gender,
    {_ts('admit_datetime')} AS admit_datetime,
    {_ts('discharge_datetime')} AS discharge_datetime,
    trim(admit_type, ' ') AS admit_type, trim(department, ' ') AS department,
    trim(attending_provider_id, ' ') AS attending_provider_id,
    trim(admit_diagnosis_code, ' ') AS admit_diagnosis_code,
    trim(discharge_diagnosis_code, ' ') AS discharge_diagnosis_code,
    trim(discharge_disposition, ' ') AS discharge_disposition,
    CAST(length_of_stay_days AS INTEGER) AS length_of_stay_days,
    source_path, ingest_ts, landed_at
  FROM bronze
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tenant_id, mrn, admit_datetime ORDER BY {_CLEANSED_ORDER}) AS rn
  FROM cleansed
),
deduped AS (
  SELECT {_CLEANSED_COLUMNS} FROM ranked WHERE rn = 1
),
validated AS (
  SELECT {_CLEANSED_COLUMNS},
    CASE WHEN coalesce({_ERROR}, '') = '' THEN 'VALID' ELSE 'INVALID' END AS validation_status,
    coalesce({_ERROR}, '') AS validation_error
  FROM deduped
),
valid AS (
  SELECT {_VALID_COLUMNS} FROM validated WHERE validation_status = 'VALID'
),
quarantine AS (
  SELECT * FROM validated WHERE validation_status = 'INVALID'
),
gold AS (
  SELECT sha256(tenant_id || '||' || mrn || '||' || strftime(admit_datetime, '%Y-%m-%d %H:%M:%S')) AS admission_id,
    tenant_id, tenant_name, mrn, patient_first_name, patient_last_name, date_of_birth, gender,
    admit_datetime, discharge_datetime, admit_type, department, attending_provider_id,
    admit_diagnosis_code, discharge_diagnosis_code, discharge_disposition, length_of_stay_days
  FROM valid
)
"""


def _avg(stay: str = "length_of_stay_days") -> str:
    """Half-up rounded mean of the non-NULL stays, in exact integer arithmetic."""
    s, n = f"sum({stay})", f"count({stay})"
    return f"CASE WHEN {n} > 0 THEN sign({s}) * ((200 * abs({s}) + {n}) // (2 * {n})) / 100.0 END"


ACTIVE_TENANTS_SQL = """SELECT tenant_id, display_name, source_path FROM tenant_config
WHERE active_flag = true AND source_type = 'csv_admission'"""

BRONZE_INGEST_SQL = LAYERS_SQL + "SELECT tenant_id, tenant_name, " + ", ".join(_RAW_FIELDS) + ", source_path, ingest_ts FROM bronze"

TENANT_MISMATCH_SQL = LAYERS_SQL + """SELECT tenant_id, source_file_tenant_id, source_path FROM bronze
WHERE source_file_tenant_id IS NOT NULL AND upper(source_file_tenant_id) <> upper(tenant_id)"""

ROWS_PER_FILE_SQL = LAYERS_SQL + "SELECT tenant_id, source_path, count(*) AS row_count FROM bronze GROUP BY ALL"

RAW_DUPLICATES_SQL = LAYERS_SQL + """SELECT tenant_id, mrn, admit_datetime, count(*) AS count FROM bronze
GROUP BY ALL HAVING count(*) > 1"""

UNPARSED_BIRTH_DATES_SQL = LAYERS_SQL + f"""SELECT tenant_id, mrn, date_of_birth FROM bronze
WHERE date_of_birth IS NOT NULL AND trim(date_of_birth, ' ') <> '' AND ({_date('date_of_birth')}) IS NULL"""

UNPARSED_ADMIT_TIMES_SQL = LAYERS_SQL + f"""SELECT tenant_id, mrn, admit_datetime FROM bronze
WHERE admit_datetime IS NOT NULL AND trim(admit_datetime, ' ') <> '' AND ({_ts('admit_datetime')}) IS NULL"""

UNPARSED_DISCHARGE_TIMES_SQL = LAYERS_SQL + f"""SELECT tenant_id, mrn, discharge_datetime, source_path FROM bronze
WHERE discharge_datetime IS NOT NULL AND trim(discharge_datetime, ' ') <> '' AND ({_ts('discharge_datetime')}) IS NULL"""

BRONZE_COLUMN_PROFILE_SQL = LAYERS_SQL + """, stacked AS (
  UNPIVOT (SELECT tenant_id, """ + ", ".join(
    f"coalesce({c}, chr(0) || 'null') AS {c}" for c in _RAW_FIELDS
) + """ FROM bronze) ON """ + ", ".join(_RAW_FIELDS) + """ INTO NAME column_name VALUE v
)
SELECT tenant_id, column_name, count(*) AS row_count,
  count(*) FILTER (WHERE v = chr(0) || 'null') AS null_count,
  count(*) FILTER (WHERE v <> chr(0) || 'null' AND trim(v, ' ') = '') AS blank_count,
  count(DISTINCT v) FILTER (WHERE v <> chr(0) || 'null') AS distinct_count
FROM stacked GROUP BY ALL"""

RAGGED_RECORDS_SQL = LAYERS_SQL + """SELECT tenant_id, source_path,
  count(*) FILTER (WHERE field_count < 15) AS short_records,
  count(*) FILTER (WHERE field_count > 15) AS long_records,
  count(*) AS records
FROM bronze GROUP BY tenant_id, source_path
HAVING count(*) FILTER (WHERE field_count <> 15) > 0"""

LATE_FILES_SQL = LAYERS_SQL + """, per_file AS (
  SELECT tenant_id, source_path, landed_at,
    max(admit_datetime) FILTER (WHERE admit_datetime <= landed_at) AS max_admit
  FROM cleansed GROUP BY ALL
)
SELECT tenant_id, source_path, landed_at, max_admit,
  CAST(floor(epoch_us(landed_at - max_admit) / 86400000000.0) AS INTEGER) AS lag_days
FROM per_file
WHERE max_admit IS NOT NULL AND floor(epoch_us(landed_at - max_admit) / 86400000000.0) >= 14"""

CLEANSE_ADMISSIONS_SQL = LAYERS_SQL + f"SELECT {_CLEANSED_COLUMNS} FROM cleansed"

DEDUP_LATEST_SQL = LAYERS_SQL + "SELECT * FROM deduped"

DEDUP_LOSERS_SQL = LAYERS_SQL + f"""SELECT r.tenant_id, r.mrn, r.admit_datetime, r.source_path,
  w.source_path AS winner_source_path,
  ({" AND ".join(f"r.{c.strip()} IS NOT DISTINCT FROM w.{c.strip()}" for c in _CLEANSED_COLUMNS.split(","))}) AS same_values
FROM ranked r JOIN ranked w
  ON w.rn = 1 AND r.tenant_id IS NOT DISTINCT FROM w.tenant_id AND r.mrn IS NOT DISTINCT FROM w.mrn
  AND r.admit_datetime IS NOT DISTINCT FROM w.admit_datetime
WHERE r.rn > 1"""

DEDUP_SUMMARY_SQL = LAYERS_SQL + """SELECT (SELECT count(*) FROM cleansed) AS rows_before,
  (SELECT count(*) FROM deduped) AS rows_after,
  (SELECT count(*) FROM cleansed) - (SELECT count(*) FROM deduped) AS rows_removed"""

TYPED_DUPLICATES_SQL = LAYERS_SQL + """SELECT tenant_id, mrn, admit_datetime, count(*) AS count FROM cleansed
GROUP BY ALL HAVING count(*) > 1"""

RESENT_FILES_SQL = LAYERS_SQL + """, keys AS (
  SELECT DISTINCT tenant_id, source_path, mrn, admit_datetime FROM cleansed
  WHERE mrn IS NOT NULL AND admit_datetime IS NOT NULL
), per_file AS (
  SELECT tenant_id, source_path, count(*) AS n FROM keys GROUP BY ALL
)
SELECT a.tenant_id, a.source_path AS file_a, b.source_path AS file_b, count(*) AS shared_keys,
  any_value(pa.n) AS keys_a, any_value(pb.n) AS keys_b
FROM keys a JOIN keys b ON a.tenant_id = b.tenant_id AND a.mrn = b.mrn
  AND a.admit_datetime = b.admit_datetime AND a.source_path < b.source_path
JOIN per_file pa ON pa.tenant_id = a.tenant_id AND pa.source_path = a.source_path
JOIN per_file pb ON pb.tenant_id = b.tenant_id AND pb.source_path = b.source_path
GROUP BY a.tenant_id, a.source_path, b.source_path"""

RULE_FAILURES_SQL = LAYERS_SQL + "\nUNION ALL\n".join(
    f"SELECT tenant_id, mrn, admit_datetime, {n} AS rule_no, '{msg}' AS message FROM deduped WHERE {cond}"
    for n, msg, cond in _RULES
)

VALIDATE_ADMISSIONS_SQL = LAYERS_SQL + "SELECT * FROM validated"

SILVER_VALID_SQL = LAYERS_SQL + "SELECT * FROM valid"

SILVER_QUARANTINE_SQL = LAYERS_SQL + "SELECT * FROM quarantine"

SILVER_JOB_SQL = VALIDATE_ADMISSIONS_SQL

ERROR_FREQUENCY_SQL = LAYERS_SQL + """SELECT error, count(*) AS count
FROM (SELECT unnest(string_split(validation_error, '; ')) AS error FROM quarantine)
GROUP BY error"""

ERROR_RANKING_SQL = LAYERS_SQL + """SELECT CAST(row_number() OVER (ORDER BY count DESC, error) AS INTEGER) AS rank, error, count
FROM (SELECT error, count(*) AS count
      FROM (SELECT unnest(string_split(validation_error, '; ')) AS error FROM quarantine)
      GROUP BY error)
ORDER BY rank"""

RULE_FAILURES_BY_TENANT_SQL = LAYERS_SQL + """, rules AS (SELECT CAST(range AS INTEGER) AS rule_no FROM range(1, 11)),
tenants AS (SELECT tenant_id, count(*) AS checked_rows FROM deduped GROUP BY ALL),
failures AS (""" + "\nUNION ALL\n".join(
    f"SELECT tenant_id, {n} AS rule_no FROM deduped WHERE {cond}" for n, _, cond in _RULES
) + """)
SELECT t.tenant_id, r.rule_no, count(f.rule_no) AS failed_rows, any_value(t.checked_rows) AS checked_rows,
  count(f.rule_no) / any_value(t.checked_rows) AS failure_rate
FROM tenants t CROSS JOIN rules r
LEFT JOIN failures f ON f.tenant_id = t.tenant_id AND f.rule_no = r.rule_no
GROUP BY t.tenant_id, r.rule_no"""

INVALID_CODE_FREQUENCY_SQL = LAYERS_SQL + f"""SELECT 'admit_diagnosis_code' AS code_column, admit_diagnosis_code AS code, count(*) AS rows
FROM deduped WHERE {_RULES[8][2]} GROUP BY ALL
UNION ALL
SELECT 'discharge_diagnosis_code', discharge_diagnosis_code, count(*)
FROM deduped WHERE {_RULES[9][2]} GROUP BY ALL"""

QUARANTINE_BY_FILE_SQL = LAYERS_SQL + """SELECT tenant_id, source_path, count(*) AS kept_rows,
  count(*) FILTER (WHERE validation_status = 'INVALID') AS invalid_rows,
  count(*) FILTER (WHERE validation_status = 'INVALID') / count(*) AS invalid_share
FROM validated GROUP BY ALL"""

STAY_CONSISTENCY_SQL = LAYERS_SQL + """SELECT tenant_id, mrn, admit_datetime, discharge_datetime, length_of_stay_days,
  CAST(date_diff('day', CAST(admit_datetime AS DATE), CAST(discharge_datetime AS DATE)) AS INTEGER) AS computed_days
FROM valid
WHERE discharge_datetime IS NOT NULL AND (length_of_stay_days IS NULL OR length_of_stay_days < 0
  OR abs(length_of_stay_days - date_diff('day', CAST(admit_datetime AS DATE), CAST(discharge_datetime AS DATE))) > 1)"""

SILVER_RECONCILIATION_SQL = LAYERS_SQL + """, b AS (SELECT tenant_id, count(*) AS bronze_rows FROM cleansed GROUP BY ALL),
d AS (SELECT tenant_id, count(*) AS dedup_rows,
        count(*) FILTER (WHERE validation_status = 'VALID') AS valid_rows,
        count(*) FILTER (WHERE validation_status = 'INVALID') AS quarantine_rows
      FROM validated GROUP BY ALL)
SELECT b.tenant_id, b.bronze_rows, coalesce(d.valid_rows, 0) AS valid_rows,
  coalesce(d.quarantine_rows, 0) AS quarantine_rows,
  b.bronze_rows - coalesce(d.dedup_rows, 0) AS removed_rows,
  b.bronze_rows = coalesce(d.valid_rows, 0) + coalesce(d.quarantine_rows, 0) + b.bronze_rows - coalesce(d.dedup_rows, 0) AS balanced
FROM b LEFT JOIN d ON b.tenant_id = d.tenant_id"""

TENANT_QUALITY_SCORECARD_SQL = LAYERS_SQL + """, t AS (SELECT DISTINCT tenant_id FROM feeds),
b AS (SELECT tenant_id, count(DISTINCT source_path) AS files_read, count(*) AS bronze_rows,
        count(*) FILTER (WHERE source_file_tenant_id IS NOT NULL AND upper(source_file_tenant_id) <> upper(tenant_id)) AS mismatch_rows
      FROM bronze GROUP BY ALL),
d AS (SELECT tenant_id, count(*) AS dedup_rows,
        count(*) FILTER (WHERE validation_status = 'VALID') AS valid_rows,
        count(*) FILTER (WHERE validation_status = 'INVALID') AS quarantine_rows
      FROM validated GROUP BY ALL)
SELECT t.tenant_id, coalesce(b.files_read, 0) AS files_read, coalesce(b.bronze_rows, 0) AS bronze_rows,
  coalesce(d.dedup_rows, 0) AS dedup_rows, coalesce(d.valid_rows, 0) AS valid_rows,
  coalesce(d.quarantine_rows, 0) AS quarantine_rows,
  CASE WHEN coalesce(d.dedup_rows, 0) > 0 THEN d.valid_rows / d.dedup_rows END AS valid_share,
  coalesce(b.mismatch_rows, 0) AS mismatch_rows
FROM t LEFT JOIN b ON b.tenant_id = t.tenant_id LEFT JOIN d ON d.tenant_id = t.tenant_id"""

ADMISSION_KEY_SQL = LAYERS_SQL + "SELECT tenant_id, mrn, admit_datetime, admission_id FROM gold"

GOLD_JOB_SQL = LAYERS_SQL + "SELECT * FROM gold"

GOLD_PREVIEW_SQL = LAYERS_SQL + "SELECT * FROM gold ORDER BY admission_id LIMIT 10"

METRICS_BY_DEPARTMENT_SQL = LAYERS_SQL + f"""SELECT tenant_id, tenant_name, department, count(*) AS admission_count,
  {_avg()} AS avg_length_of_stay_days,
  min(length_of_stay_days) AS min_length_of_stay_days, max(length_of_stay_days) AS max_length_of_stay_days
FROM valid GROUP BY ALL"""

METRICS_BY_ADMIT_TYPE_SQL = LAYERS_SQL + f"""SELECT tenant_id, tenant_name, admit_type, count(*) AS admission_count,
  {_avg()} AS avg_length_of_stay_days
FROM valid GROUP BY ALL"""

METRICS_BY_DISPOSITION_SQL = LAYERS_SQL + """SELECT tenant_id, tenant_name, discharge_disposition, count(*) AS discharge_count
FROM valid GROUP BY ALL"""

_GOLD_METRICS_BODY = f"""gm AS (
  SELECT 'by_department' AS metric_type, tenant_id, tenant_name, department AS dimension,
    count(*) AS admission_count, {_avg()} AS avg_length_of_stay_days,
    min(length_of_stay_days) AS min_length_of_stay_days, max(length_of_stay_days) AS max_length_of_stay_days
  FROM valid GROUP BY tenant_id, tenant_name, department
  UNION ALL
  SELECT 'by_admit_type', tenant_id, tenant_name, admit_type, count(*), {_avg()}, NULL, NULL
  FROM valid GROUP BY tenant_id, tenant_name, admit_type
  UNION ALL
  SELECT 'by_discharge_disposition', tenant_id, tenant_name, discharge_disposition, count(*), NULL, NULL, NULL
  FROM valid GROUP BY tenant_id, tenant_name, discharge_disposition
)"""

GOLD_METRICS_SQL = LAYERS_SQL + ", " + _GOLD_METRICS_BODY + " SELECT * FROM gm"

SMALL_CELL_SUPPRESSED_METRICS_SQL = LAYERS_SQL + ", " + _GOLD_METRICS_BODY + """
SELECT metric_type, tenant_id, tenant_name, dimension,
  CASE WHEN admission_count >= 11 THEN admission_count END AS admission_count,
  CASE WHEN admission_count >= 11 THEN avg_length_of_stay_days END AS avg_length_of_stay_days,
  CASE WHEN admission_count >= 11 THEN min_length_of_stay_days END AS min_length_of_stay_days,
  CASE WHEN admission_count >= 11 THEN max_length_of_stay_days END AS max_length_of_stay_days,
  admission_count < 11 AS suppressed
FROM gm"""

METRICS_ROLLUP_SQL = LAYERS_SQL + f"""SELECT
  CASE grouping(tenant_id, department, admit_type) WHEN 0 THEN 'tenant_department_type'
    WHEN 1 THEN 'tenant_department' WHEN 3 THEN 'tenant' ELSE 'all' END AS level,
  tenant_id, department, admit_type, count(*) AS admission_count,
  count(DISTINCT (tenant_id, mrn)) AS patient_count, {_avg()} AS avg_length_of_stay_days
FROM valid GROUP BY ROLLUP (tenant_id, department, admit_type)"""

LAYER_COUNTS_SQL = LAYERS_SQL + ", " + _GOLD_METRICS_BODY + """
SELECT 'bronze' AS layer, tenant_id, count(*) AS row_count FROM bronze GROUP BY ALL
UNION ALL SELECT 'silver_valid', tenant_id, count(*) FROM valid GROUP BY ALL
UNION ALL SELECT 'silver_quarantine', tenant_id, count(*) FROM quarantine GROUP BY ALL
UNION ALL SELECT 'gold_admissions', tenant_id, count(*) FROM gold GROUP BY ALL
UNION ALL SELECT 'gold_metrics', tenant_id, count(*) FROM gm GROUP BY ALL"""

FULL_REFRESH_SQL = LAYERS_SQL + ", " + _GOLD_METRICS_BODY + """
SELECT 'bronze' AS table_name, count(*) AS row_count FROM bronze
UNION ALL SELECT 'silver_valid', count(*) FROM valid
UNION ALL SELECT 'silver_quarantine', count(*) FROM quarantine
UNION ALL SELECT 'gold_admissions', count(*) FROM gold
UNION ALL SELECT 'gold_metrics', count(*) FROM gm"""

TENANT_RERUN_SQL = GOLD_JOB_SQL

MASK_INVENTORY_SQL = """SELECT column_name, mask_name FROM mask_policies
WHERE table_schema = 'gold' AND table_name = 'csv_admissions'"""

PHI_AUTHORIZED_READERS_SQL = """SELECT DISTINCT user_name FROM phi_members WHERE group_name = 'phi_authorized_users'"""

UNMASKED_PHI_COLUMNS_SQL = """SELECT e.* FROM (VALUES
  ('bronze', 'csv_admission_raw', 'mrn'), ('bronze', 'csv_admission_raw', 'patient_first_name'),
  ('bronze', 'csv_admission_raw', 'patient_last_name'), ('bronze', 'csv_admission_raw', 'date_of_birth'),
  ('silver', 'csv_admission_valid', 'mrn'), ('silver', 'csv_admission_valid', 'patient_first_name'),
  ('silver', 'csv_admission_valid', 'patient_last_name'), ('silver', 'csv_admission_valid', 'date_of_birth'),
  ('silver', 'csv_admission_quarantine', 'mrn'), ('silver', 'csv_admission_quarantine', 'patient_first_name'),
  ('silver', 'csv_admission_quarantine', 'patient_last_name'), ('silver', 'csv_admission_quarantine', 'date_of_birth'),
  ('silver', 'csv_admission_quarantine', 'date_of_birth_raw'),
  ('gold', 'csv_admissions', 'mrn'), ('gold', 'csv_admissions', 'patient_first_name'),
  ('gold', 'csv_admissions', 'patient_last_name'), ('gold', 'csv_admissions', 'date_of_birth')
) AS e(table_schema, table_name, column_name)
WHERE NOT EXISTS (SELECT 1 FROM mask_policies p WHERE p.table_schema = e.table_schema
  AND p.table_name = e.table_name AND p.column_name = e.column_name AND p.mask_name IS NOT NULL)"""


def masked_admissions_sql(member: bool) -> str:
    """Gold admissions as a member (clear values) or a non-member (masked) sees them."""
    if member:
        return GOLD_JOB_SQL
    bound = """(SELECT mask_name FROM mask_policies WHERE table_schema = 'gold'
      AND table_name = 'csv_admissions' AND column_name = '{c}' LIMIT 1)"""

    def masked(c: str, typ: str) -> str:
        return (
            f"CASE {bound.format(c=c)} WHEN 'mask_string' THEN 'REDACTED' "
            f"WHEN 'mask_date' THEN NULL ELSE CAST({c} AS VARCHAR) END"
        )

    text_cols = ["mrn", "patient_first_name", "patient_last_name"]
    cols = [
        "admission_id", "tenant_id", "tenant_name", "mrn", "patient_first_name", "patient_last_name",
        "date_of_birth", "gender", "admit_datetime", "discharge_datetime", "admit_type", "department",
        "attending_provider_id", "admit_diagnosis_code", "discharge_diagnosis_code",
        "discharge_disposition", "length_of_stay_days",
    ]
    select = []
    for c in cols:
        if c in text_cols:
            select.append(f"{masked(c, 'VARCHAR')} AS {c}")
        elif c == "date_of_birth":
            select.append(f"CAST(CASE {bound.format(c=c)} WHEN 'mask_date' THEN NULL ELSE date_of_birth END AS DATE) AS date_of_birth")
        else:
            select.append(c)
    return LAYERS_SQL + "SELECT " + ", ".join(select) + " FROM gold"


MASKED_ADMISSIONS_SQL = masked_admissions_sql(member=False)

MONTHLY_ADMISSIONS_SQL = LAYERS_SQL + f"""SELECT tenant_id, CAST(date_trunc('month', admit_datetime) AS DATE) AS month,
  count(*) AS admissions, count(DISTINCT mrn) AS patients, {_avg()} AS avg_length_of_stay_days
FROM valid GROUP BY ALL"""

PROVIDER_WORKLOAD_SQL = LAYERS_SQL + f"""SELECT tenant_id, attending_provider_id, count(*) AS admissions,
  count(DISTINCT mrn) AS patients, {_avg()} AS avg_length_of_stay_days,
  min(admit_datetime) AS first_admit, max(admit_datetime) AS last_admit
FROM valid GROUP BY ALL"""

PATIENT_HISTORY_SQL = LAYERS_SQL + """SELECT tenant_id, mrn, count(*) AS admissions, min(admit_datetime) AS first_admit,
  max(admit_datetime) AS last_admit, sum(length_of_stay_days) AS total_stay_days,
  count(DISTINCT department) AS departments
FROM valid GROUP BY ALL"""

FREQUENT_PATIENTS_SQL = LAYERS_SQL + """SELECT tenant_id, CAST(rank AS INTEGER) AS rank, mrn, admissions FROM (
  SELECT tenant_id, mrn, count(*) AS admissions,
    row_number() OVER (PARTITION BY tenant_id ORDER BY count(*) DESC, mrn) AS rank
  FROM valid GROUP BY tenant_id, mrn) WHERE rank <= 5"""

TOP_DIAGNOSES_SQL = LAYERS_SQL + """SELECT tenant_id, CAST(rank AS INTEGER) AS rank, code, admissions FROM (
  SELECT tenant_id, admit_diagnosis_code AS code, count(*) AS admissions,
    row_number() OVER (PARTITION BY tenant_id ORDER BY count(*) DESC, admit_diagnosis_code) AS rank
  FROM valid WHERE admit_diagnosis_code IS NOT NULL AND admit_diagnosis_code <> ''
  GROUP BY tenant_id, admit_diagnosis_code) WHERE rank <= 10"""

_NEXT_ADMIT = """nxt AS (
  SELECT tenant_id, mrn, admit_datetime, discharge_datetime,
    lead(admit_datetime) OVER (PARTITION BY tenant_id, mrn ORDER BY admit_datetime) AS next_admit
  FROM valid
)"""

READMISSIONS_30D_SQL = LAYERS_SQL + ", " + _NEXT_ADMIT + """
SELECT tenant_id, mrn, admit_datetime AS index_admit, discharge_datetime AS index_discharge,
  next_admit AS readmit,
  CAST(floor(epoch_us(next_admit - discharge_datetime) / 86400000000.0) AS INTEGER) AS days_between
FROM nxt
WHERE discharge_datetime IS NOT NULL AND next_admit >= discharge_datetime
  AND epoch_us(next_admit - discharge_datetime) <= 2592000000000"""

OVERLAPPING_STAYS_SQL = LAYERS_SQL + ", " + _NEXT_ADMIT + """
SELECT tenant_id, mrn, admit_datetime AS first_admit, discharge_datetime AS first_discharge,
  next_admit AS second_admit
FROM nxt WHERE next_admit IS NOT NULL AND (discharge_datetime IS NULL OR discharge_datetime > next_admit)"""

OPEN_ENCOUNTERS_SQL = LAYERS_SQL + """SELECT tenant_id, mrn, admit_datetime, department,
  CAST(floor(epoch_us(TIMESTAMP '2026-01-01 00:00:00' - admit_datetime) / 86400000000.0) AS INTEGER) AS days_open
FROM valid
WHERE discharge_datetime IS NULL
  AND floor(epoch_us(TIMESTAMP '2026-01-01 00:00:00' - admit_datetime) / 86400000000.0) >= 30"""

LOS_PERCENTILES_SQL = LAYERS_SQL + """, r AS (
  SELECT tenant_id, department, length_of_stay_days AS v,
    row_number() OVER (PARTITION BY tenant_id, department ORDER BY length_of_stay_days) AS i,
    count(*) OVER (PARTITION BY tenant_id, department) AS n
  FROM valid WHERE length_of_stay_days IS NOT NULL
)
SELECT tenant_id, department, any_value(n) AS stays,
  max(v) FILTER (WHERE i = (n + 1) // 2) AS median_stay,
  max(v) FILTER (WHERE i = (9 * n + 9) // 10) AS p90_stay
FROM r GROUP BY tenant_id, department"""

AGE_BAND_MIX_SQL = LAYERS_SQL + """, aged AS (
  SELECT tenant_id, department, date_of_birth,
    year(CAST(admit_datetime AS DATE)) - year(date_of_birth)
      - CASE WHEN (month(CAST(admit_datetime AS DATE)), day(CAST(admit_datetime AS DATE)))
                  < (month(date_of_birth), day(date_of_birth)) THEN 1 ELSE 0 END AS age
  FROM valid
)
SELECT tenant_id, department,
  CASE WHEN date_of_birth IS NULL THEN 'unknown' WHEN age < 1 THEN '0' WHEN age <= 17 THEN '1-17'
       WHEN age <= 44 THEN '18-44' WHEN age <= 64 THEN '45-64' WHEN age <= 84 THEN '65-84' ELSE '85+' END AS age_band,
  count(*) AS admissions
FROM aged GROUP BY ALL"""

_AGE_BANDS = """aged AS (
  SELECT *, year(CAST(admit_datetime AS DATE)) - year(date_of_birth)
      - CASE WHEN strftime(admit_datetime, '%m%d') < strftime(date_of_birth, '%m%d') THEN 1 ELSE 0 END AS age
  FROM valid
), banded AS (
  SELECT *, CASE WHEN date_of_birth IS NULL THEN 'unknown' WHEN age < 1 THEN '0' WHEN age <= 17 THEN '1-17'
       WHEN age <= 44 THEN '18-44' WHEN age <= 64 THEN '45-64' WHEN age <= 84 THEN '65-84' ELSE '85+' END AS age_band
  FROM aged
)"""

RESEARCH_EXTRACT_SQL = LAYERS_SQL + ", " + _AGE_BANDS + """, sized AS (
  SELECT year(admit_datetime) AS y, age_band AS b, gender AS g, count(DISTINCT (tenant_id, mrn)) AS patients
  FROM banded GROUP BY ALL
)
SELECT CAST(y AS INTEGER) AS admit_year, age_band, gender, admit_type, department, admit_diagnosis_code,
  discharge_disposition, length_of_stay_days
FROM banded JOIN sized ON y = year(admit_datetime) AND b = age_band AND g IS NOT DISTINCT FROM gender
WHERE patients >= 11"""

ADJUSTED_READMISSION_RATES_SQL = LAYERS_SQL + ", " + _AGE_BANDS + ", " + _NEXT_ADMIT + """, counted AS (
  SELECT b.tenant_id, b.department, b.age_band,
    CASE WHEN next_admit >= b.discharge_datetime AND next_admit <= b.discharge_datetime + INTERVAL 30 DAY
      THEN 1 ELSE 0 END AS back
  FROM banded b JOIN nxt n ON n.tenant_id = b.tenant_id AND n.mrn = b.mrn AND n.admit_datetime = b.admit_datetime
  WHERE b.discharge_datetime <= TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 30 DAY
), rated AS (
  SELECT *, avg(back) OVER (PARTITION BY department, age_band) AS rate FROM counted
)
SELECT tenant_id, count(*) AS discharges, CAST(sum(back) AS BIGINT) AS readmitted, sum(rate) AS expected,
  CASE WHEN sum(rate) > 0 THEN sum(back) / sum(rate) END AS ratio
FROM rated GROUP BY tenant_id"""

READMISSION_FEATURES_SQL = LAYERS_SQL + """SELECT g.admission_id, g.tenant_id, g.discharge_datetime,
  count(e.admission_id) AS prior_admissions,
  CAST(floor(epoch_us(g.admit_datetime - max(e.discharge_datetime) FILTER (WHERE e.discharge_datetime <= g.admit_datetime))
    / 86400000000.0) AS INTEGER) AS days_since_previous_discharge,
  g.length_of_stay_days
FROM gold g LEFT JOIN gold e
  ON e.tenant_id = g.tenant_id AND e.mrn = g.mrn AND e.admit_datetime < g.admit_datetime
WHERE g.discharge_datetime IS NOT NULL
GROUP BY g.admission_id, g.tenant_id, g.discharge_datetime, g.admit_datetime, g.length_of_stay_days"""


def _respelt(code: str) -> str:
    capitals = f"translate({code}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"
    dotted = f"CASE WHEN contains({code}, '.') OR length({code}) <= 3 THEN {capitals} ELSE {capitals}[:3] || '.' || {capitals}[4:] END"
    shape = "'[A-Z][0-9][0-9A-Z](\\.[0-9A-Z]{1,4})?'"
    return f"CASE WHEN NOT regexp_full_match({code}, {shape}) AND regexp_full_match({dotted}, {shape}) THEN {dotted} ELSE {code} END"


QUARANTINE_REPAIR_SQL = LAYERS_SQL + f""", mended AS (
  SELECT * REPLACE (coalesce(date_of_birth, {_date('date_of_birth_raw')}) AS date_of_birth,
    {_respelt('admit_diagnosis_code')} AS admit_diagnosis_code,
    {_respelt('discharge_diagnosis_code')} AS discharge_diagnosis_code)
  FROM quarantine
)
SELECT tenant_id, mrn, admit_datetime, date_of_birth, admit_diagnosis_code, discharge_diagnosis_code,
  CASE WHEN coalesce({_ERROR}, '') = '' THEN 'VALID' ELSE 'INVALID' END AS validation_status,
  coalesce({_ERROR}, '') AS validation_error
FROM mended"""

DAILY_CENSUS_SQL = LAYERS_SQL + """, days AS (
  SELECT tenant_id, CAST(unnest(generate_series(min(CAST(admit_datetime AS DATE)), DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day
  FROM valid GROUP BY tenant_id
)
SELECT * FROM (SELECT d.tenant_id, d.day,
  (SELECT count(*) FROM valid v WHERE v.tenant_id = d.tenant_id AND v.admit_datetime < d.day + INTERVAL 1 DAY
     AND (v.discharge_datetime IS NULL OR v.discharge_datetime >= d.day + INTERVAL 1 DAY)) AS in_house,
  (SELECT count(*) FROM valid v WHERE v.tenant_id = d.tenant_id AND CAST(v.admit_datetime AS DATE) = d.day) AS admissions,
  (SELECT count(*) FROM valid v WHERE v.tenant_id = d.tenant_id AND CAST(v.discharge_datetime AS DATE) = d.day) AS discharges
FROM days d
WHERE d.day < DATE '2026-01-01')
WHERE in_house > 0 OR admissions > 0 OR discharges > 0"""

ADMISSIONS_MOVING_AVERAGE_SQL = LAYERS_SQL + """, per_day AS (
  SELECT tenant_id, CAST(admit_datetime AS DATE) AS day, count(*) AS admissions FROM valid GROUP BY ALL
), span AS (
  SELECT tenant_id, min(day) AS first_day, max(day) AS last_day FROM per_day GROUP BY ALL
), days AS (
  SELECT tenant_id, first_day, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM span
)
SELECT d.tenant_id, d.day, coalesce(p.admissions, 0) AS admissions,
  (SELECT coalesce(sum(p2.admissions), 0) FROM per_day p2 WHERE p2.tenant_id = d.tenant_id
     AND p2.day BETWEEN d.day - INTERVAL 6 DAY AND d.day) / least(date_diff('day', d.first_day, d.day) + 1, 7) AS avg_7d
FROM days d LEFT JOIN per_day p ON p.tenant_id = d.tenant_id AND p.day = d.day"""

SCHEMA_CONTRACT_CHECK_SQL = """SELECT CAST(NULL AS VARCHAR) AS column_name, CAST(NULL AS VARCHAR) AS expected_type,
  CAST(NULL AS VARCHAR) AS actual_type WHERE false"""
