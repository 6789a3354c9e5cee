"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state exactly.

Each constant is one query over views named after the input tables (census_records,
scoring_requests, label_updates, survey_files, survey_lines, areas). The tests run them in DuckDB
and compare with the Spark jobs. They restate the rules independently of the Spark code: the
cleaning is written as CASE expressions, the versions as joins, the dictionaries as window ranks.
"""

from __future__ import annotations


_UNICODE_HYPHEN = "\u2010"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^[\\s\\p{{Z}}\\x{{FEFF}}]+|[\\s\\p{{Z}}\\x{{FEFF}}]+$', '', 'g')"


def _category(x: str, values: tuple[str, ...]) -> str:
    key = f"lower(replace({_strip(x)}, '{_UNICODE_HYPHEN}', '-'))"
    whens = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in values)
    return f"(CASE {key} {whens} END)"


def _label(x: str) -> str:
    key = f"lower(regexp_replace({_strip(x)}, '\\.$', ''))"
    return f"(CASE {key} WHEN '>50k' THEN '>50K' WHEN '<=50k' THEN '<=50K' END)"


SEX = ("Male", "Female")
WORKCLASS = ("Private", "Self-emp", "Gov")
EDUCATION = ("11th", "HS-grad", "Some-college", "Assoc", "Bachelors", "Masters", "Doctorate")


def _clean_select(prefix: str = "") -> str:
    p = prefix
    return (
        f"CASE WHEN {p}age BETWEEN 16 AND 100 THEN {p}age END AS age, "
        f"{_category(p + 'sex', SEX)} AS sex, "
        f"{_category(p + 'workclass', WORKCLASS)} AS workclass, "
        f"CASE WHEN {p}fnlwgt >= 1 THEN {p}fnlwgt END AS fnlwgt, "
        f"{_category(p + 'education', EDUCATION)} AS education, "
        f"CASE WHEN {p}hours_per_week BETWEEN 1 AND 99 THEN {p}hours_per_week END AS hours_per_week"
    )


TABLE_SHAPE_SQL = "SELECT count(*)::BIGINT AS n_rows, 12::INTEGER AS n_columns FROM census_records"

NULL_COUNTS_SQL = """
SELECT column_name, n_null::BIGINT AS n_null FROM (
  UNPIVOT (SELECT count(*) - count(record_id) AS record_id, count(*) - count(area_id) AS area_id,
                  count(*) - count(age) AS age, count(*) - count(sex) AS sex,
                  count(*) - count(workclass) AS workclass, count(*) - count(fnlwgt) AS fnlwgt,
                  count(*) - count(education) AS education, count(*) - count(hours_per_week) AS hours_per_week,
                  count(*) - count(label) AS label, count(*) - count(collected_at) AS collected_at,
                  count(*) - count(loaded_at) AS loaded_at, count(*) - count(note) AS note
           FROM census_records)
  ON COLUMNS(*) INTO NAME column_name VALUE n_null)
"""

DESCRIBE_NUMERIC_SQL = """
SELECT column_name, count(v)::BIGINT AS n, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT 'age' AS column_name, age::DOUBLE AS v FROM census_records
      UNION ALL SELECT 'fnlwgt', fnlwgt::DOUBLE FROM census_records
      UNION ALL SELECT 'hours_per_week', hours_per_week::DOUBLE FROM census_records)
GROUP BY column_name
"""

CLASS_DISTRIBUTION_SQL = "SELECT label, count(*)::BIGINT AS n FROM census_records GROUP BY label"

PROJECT_COLUMNS_SQL = (
    "SELECT record_id, age, sex, workclass, fnlwgt, education, hours_per_week FROM census_records"
)

NORMALIZE_CENSUS_VALUES_SQL = f"""
SELECT record_id, timezone('UTC', loaded_at) AS loaded_at, {_clean_select()}, {_label('label')} AS label
FROM census_records
"""

CATEGORY_VALUE_AUDIT_SQL = f"""
WITH cells AS (
  SELECT 'sex' AS column_name, sex AS raw_value, {_category('sex', SEX)} AS canonical FROM census_records
  UNION ALL SELECT 'workclass', workclass, {_category('workclass', WORKCLASS)} FROM census_records
  UNION ALL SELECT 'education', education, {_category('education', EDUCATION)} FROM census_records
  UNION ALL SELECT 'label', label, {_label('label')} FROM census_records)
SELECT column_name, raw_value, count(*)::BIGINT AS n, any_value(canonical) AS canonical,
       coalesce(raw_value = any_value(canonical), false) AS is_canonical
FROM cells GROUP BY column_name, raw_value
"""

RANGE_VIOLATION_REPORT_SQL = """
WITH cells AS (
  SELECT 'age' AS column_name, age AS v,
         CASE WHEN age IS NULL THEN 'null' WHEN age < 16 THEN 'below' WHEN age > 100 THEN 'above' END AS problem
  FROM census_records
  UNION ALL SELECT 'hours_per_week', hours_per_week,
         CASE WHEN hours_per_week IS NULL THEN 'null' WHEN hours_per_week < 1 THEN 'below'
              WHEN hours_per_week > 99 THEN 'above' END FROM census_records
  UNION ALL SELECT 'fnlwgt', fnlwgt,
         CASE WHEN fnlwgt IS NULL THEN 'null' WHEN fnlwgt < 1 THEN 'below' END FROM census_records)
SELECT column_name, problem, count(*)::BIGINT AS n, min(v)::INTEGER AS example_min, max(v)::INTEGER AS example_max
FROM cells WHERE problem IS NOT NULL GROUP BY column_name, problem
"""

_LATEST_CTE = """
versions AS (SELECT *, count(*) AS copies FROM census_records GROUP BY ALL),
per_key AS (SELECT record_id, sum(copies) AS n_rows, count(*) AS n_versions, max(loaded_at) AS latest
            FROM versions GROUP BY record_id),
top AS (SELECT v.* FROM versions v JOIN per_key k ON v.record_id = k.record_id AND v.loaded_at = k.latest),
latest AS (SELECT top.* EXCLUDE (copies), per_key.n_rows, per_key.n_versions
           FROM top JOIN per_key USING (record_id)
           WHERE record_id IN (SELECT record_id FROM top GROUP BY record_id HAVING count(*) = 1))
"""

DEDUPE_CENSUS_RECORDS_SQL = f"""
WITH {_LATEST_CTE}
SELECT record_id, area_id, age, sex, workclass, fnlwgt, education, hours_per_week, label,
       timezone('UTC', collected_at) AS collected_at, timezone('UTC', loaded_at) AS loaded_at, note,
       n_rows::BIGINT AS n_rows, n_versions::BIGINT AS n_versions
FROM latest
"""

_TRAINING_CTE = f"""
{_LATEST_CTE},
clean AS (SELECT record_id, area_id, {_clean_select()}, {_label('label')} AS label FROM latest),
t AS (SELECT * FROM clean
      WHERE age IS NOT NULL AND sex IS NOT NULL AND workclass IS NOT NULL AND fnlwgt IS NOT NULL
        AND education IS NOT NULL AND hours_per_week IS NOT NULL AND label IS NOT NULL)
"""

INDEX_CATEGORIES_SQL = f"""
WITH {_TRAINING_CTE},
cells AS (SELECT 'sex' AS column_name, sex AS category FROM t
          UNION ALL SELECT 'workclass', workclass FROM t
          UNION ALL SELECT 'education', education FROM t),
counts AS (SELECT column_name, category, count(*) AS n FROM cells GROUP BY ALL),
ranked AS (SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) - 1) AS ordinal,
                  count(*) OVER (PARTITION BY column_name) AS k FROM counts)
SELECT column_name, category, ordinal::INTEGER AS ordinal, n::BIGINT AS n, ordinal < k - 1 AS encoded FROM ranked
"""

INDEX_LABEL_SQL = f"""
WITH {_TRAINING_CTE},
counts AS (SELECT label, count(*) AS n FROM t GROUP BY label)
SELECT label, (row_number() OVER (ORDER BY n DESC, label) - 1)::INTEGER AS ordinal, n::BIGINT AS n,
       label = '>50K' AS is_positive
FROM counts
"""

OBSERVED_SEGMENT_RATES_SQL = f"""
WITH {_LATEST_CTE},
clean AS (SELECT {_clean_select()}, {_label('label')} AS label FROM latest)
SELECT sex, workclass, education, count(*)::BIGINT AS n, count_if(label = '>50K')::BIGINT AS n_positive,
       count_if(label = '>50K') / count(*) AS positive_rate
FROM clean WHERE label IS NOT NULL GROUP BY sex, workclass, education
"""

AREA_LABEL_RATES_SQL = f"""
WITH {_LATEST_CTE},
clean AS (SELECT area_id, {_label('label')} AS label FROM latest),
rates AS (SELECT area_id, count(*) AS n, count_if(label = '>50K') AS n_positive FROM clean
          WHERE label IS NOT NULL GROUP BY area_id)
SELECT r.area_id, a.area_name, a.province, a.urban, r.n::BIGINT AS n, r.n_positive::BIGINT AS n_positive,
       r.n_positive / r.n AS positive_rate
FROM rates r LEFT JOIN areas a USING (area_id)
"""

_WINNERS_CTE = f"""
updates AS (SELECT DISTINCT update_id, record_id, {_label('label')} AS label, updated_at FROM label_updates),
ranked_updates AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC, update_id DESC) AS r
                   FROM updates WHERE label IS NOT NULL),
winners AS (SELECT record_id, label AS corrected_label, update_id FROM ranked_updates WHERE r = 1)
"""

APPLY_LABEL_CORRECTIONS_SQL = f"""
WITH {_LATEST_CTE}, {_WINNERS_CTE}
SELECT l.record_id, coalesce(w.corrected_label, {_label('l.label')}) AS label,
       CASE WHEN w.corrected_label IS NOT NULL THEN 'correction' ELSE 'record' END AS label_source,
       w.update_id
FROM latest l LEFT JOIN winners w USING (record_id)
"""

LABEL_CORRECTION_AUDIT_SQL = f"""
WITH {_LATEST_CTE}, {_WINNERS_CTE},
named AS (SELECT record_id, count(DISTINCT update_id) AS n_corrections FROM label_updates GROUP BY record_id)
SELECT n.record_id, {_label('l.label')} AS original_label, w.corrected_label, n.n_corrections::BIGINT AS n_corrections,
       n.record_id NOT IN (SELECT record_id FROM census_records) AS orphan,
       coalesce({_label('l.label')} <> w.corrected_label, false) AS flipped
FROM named n LEFT JOIN winners w USING (record_id) LEFT JOIN latest l USING (record_id)
"""

VALIDATE_SCORING_REQUESTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM scoring_requests),
p AS (SELECT request_id, list_sort(list_filter([
        CASE WHEN age IS NULL THEN 'missing_age' END,
        CASE WHEN age < 16 OR age > 100 THEN 'range_age' END,
        CASE WHEN sex IS NULL OR {_strip('sex')} IN ('', '?') THEN 'missing_sex' END,
        CASE WHEN NOT (sex IS NULL OR {_strip('sex')} IN ('', '?')) AND {_category('sex', SEX)} IS NULL
             THEN 'unknown_sex' END,
        CASE WHEN workclass IS NULL OR {_strip('workclass')} IN ('', '?') THEN 'missing_workclass' END,
        CASE WHEN NOT (workclass IS NULL OR {_strip('workclass')} IN ('', '?'))
                  AND {_category('workclass', WORKCLASS)} IS NULL THEN 'unknown_workclass' END,
        CASE WHEN fnlwgt IS NULL THEN 'missing_fnlwgt' END,
        CASE WHEN fnlwgt < 1 THEN 'range_fnlwgt' END,
        CASE WHEN education IS NULL OR {_strip('education')} IN ('', '?') THEN 'missing_education' END,
        CASE WHEN NOT (education IS NULL OR {_strip('education')} IN ('', '?'))
                  AND {_category('education', EDUCATION)} IS NULL THEN 'unknown_education' END,
        CASE WHEN hours_per_week IS NULL THEN 'missing_hours_per_week' END,
        CASE WHEN hours_per_week < 1 OR hours_per_week > 99 THEN 'range_hours_per_week' END
      ], lambda x: x IS NOT NULL)) AS problems FROM r)
SELECT request_id, len(problems) = 0 AS valid, problems FROM p
"""

ROWS_WITH_SCHEMA_SQL = """
SELECT DISTINCT ON (request_id) request_id, age::INTEGER AS age, sex, workclass, fnlwgt::INTEGER AS fnlwgt,
       education, hours_per_week::INTEGER AS hours_per_week
FROM scoring_requests
"""

LATE_RECORD_REPORT_SQL = """
WITH d AS (SELECT DISTINCT * FROM census_records WHERE collected_at IS NOT NULL),
x AS (SELECT strftime(timezone('UTC', collected_at), '%Y-%m') AS month,
             (epoch_us(loaded_at) - epoch_us(collected_at)) / 86400e6 AS delay FROM d)
SELECT month, count(*)::BIGINT AS n_rows, count_if(delay > 7)::BIGINT AS n_late, max(delay) AS max_delay_days,
       count_if(delay < 0)::BIGINT AS n_negative
FROM x GROUP BY month
"""

_EDGE = "'^[\\s\\p{Z}\\x{FEFF}]+|[\\s\\p{Z}\\x{FEFF}]+$'"


def _field(x: str) -> str:
    t = f"regexp_replace({x}, {_EDGE}, '', 'g')"
    inner = f"(CASE WHEN regexp_matches({t}, '^\".*\"$') AND length({t}) >= 2 THEN substr({t}, 2, length({t}) - 2) ELSE {t} END)"
    v = f"regexp_replace({inner}, {_EDGE}, '', 'g')"
    return f"(CASE WHEN {v} IN ('', '?') THEN NULL ELSE {v} END)"


def _int_ok(v: str) -> str:
    return (
        f"({v} IS NULL OR (regexp_full_match({v}, '[+-]?[0-9]+') "
        f"AND TRY_CAST({v} AS BIGINT) BETWEEN -2147483648 AND 2147483647))"
    )


_NAMES = ("age", "sex", "workclass", "fnlwgt", "education", "hours_per_week", "label")

_PARSED_CTE = f"""
hdr AS (SELECT file_id, list_transform(string_split(regexp_replace(line, '\\r$', ''), ','),
                                       lambda x: lower(regexp_replace(x, {_EDGE}, '', 'g'))) AS names
        FROM survey_lines WHERE line_no = 1),
hpos AS (SELECT file_id,
           {" AND ".join(f"len(list_filter(names, lambda x: x = '{n}')) = 1" for n in _NAMES)} AS header_ok,
           {", ".join(f"list_position(names, '{n}') AS p_{n}" for n in _NAMES)}
         FROM hdr),
data AS (SELECT file_id, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM survey_lines
         WHERE line_no > 1 AND regexp_replace(regexp_replace(line, '\\r$', ''), {_EDGE}, '', 'g') <> ''),
fields AS (SELECT d.*, list_transform(string_split(d.text, ','), lambda x: {_field('x')}) AS f,
                  coalesce(h.header_ok, false) AS header_ok, {", ".join(f"h.p_{n}" for n in _NAMES)}
           FROM data d LEFT JOIN hpos h USING (file_id)),
vals AS (SELECT *, {", ".join(f"f[p_{n}] AS v_{n}" for n in _NAMES)} FROM fields),
parsed AS (SELECT file_id, line_no, line,
             CASE WHEN NOT header_ok THEN 'bad_header' WHEN len(f) <> 7 THEN 'field_count'
                  WHEN NOT ({" AND ".join(_int_ok("v_" + n) for n in ("age", "fnlwgt", "hours_per_week"))}) THEN 'bad_value'
             END AS reason,
             {", ".join(f"TRY_CAST(v_{n} AS INTEGER) AS {n}" if n in ("age", "fnlwgt", "hours_per_week") else f"v_{n} AS {n}" for n in _NAMES)}
           FROM vals)
"""

QUARANTINE_SURVEY_LINES_SQL = f"""
WITH {_PARSED_CTE}
SELECT file_id, line_no, reason, line FROM parsed WHERE reason IS NOT NULL
"""

INGEST_SURVEY_FILES_SQL = f"""
WITH {_PARSED_CTE}
SELECT file_id, line_no, {", ".join(_NAMES)} FROM parsed WHERE reason IS NULL
"""

RECONCILE_SURVEY_FILES_SQL = f"""
WITH {_PARSED_CTE},
per_file AS (SELECT file_id, count(*) AS n, count_if(reason IS NULL) AS ok, count_if(reason IS NOT NULL) AS bad
             FROM parsed GROUP BY file_id)
SELECT s.file_id, s.file_name, s.declared_rows, coalesce(p.n, 0)::BIGINT AS n_data_lines,
       coalesce(p.ok, 0)::BIGINT AS n_valid, coalesce(p.bad, 0)::BIGINT AS n_quarantined,
       s.declared_rows = coalesce(p.n, 0) AS matches
FROM survey_files s LEFT JOIN per_file p USING (file_id)
"""

DUPLICATE_REQUEST_REPORT_SQL = """
SELECT request_id, count(*)::BIGINT AS n_deliveries,
       count(DISTINCT (area_id, age, sex, workclass, fnlwgt, education, hours_per_week, channel, requested_at,
                       received_at)) = 1 AS identical,
       timezone('UTC', min(received_at)) AS first_received_at, timezone('UTC', max(received_at)) AS last_received_at
FROM scoring_requests GROUP BY request_id HAVING count(*) > 1
"""

FILTER_NULLS_SQL = """
SELECT record_id, area_id, age, sex, workclass, fnlwgt, education, hours_per_week, label,
       timezone('UTC', collected_at) AS collected_at, timezone('UTC', loaded_at) AS loaded_at, note
FROM census_records WHERE workclass IS NULL
"""

# The fitted model restated in SQL: gradient descent on centered, standardized features (the
# penalty on standardized weights makes centering a change of intercept only), 300 steps of size 4,
# which reaches the optimum of the fit's objective on these tables to about 1e-8 in probability.
_GD_STEPS = 300
_GD_STEP_SIZE = 4

_SCORED_CTE = f"""
{_TRAINING_CTE},
cat AS (UNPIVOT (SELECT record_id, sex, workclass, education FROM t) ON sex, workclass, education
        INTO NAME col VALUE val),
vocab AS (SELECT col, val, row_number() OVER (PARTITION BY col ORDER BY count(*) DESC, val) AS pos,
                 count(*) OVER (PARTITION BY col) AS k FROM cat GROUP BY col, val),
x AS (SELECT record_id, f, v::DOUBLE AS v
      FROM (UNPIVOT (SELECT record_id, age, fnlwgt, hours_per_week FROM t) ON age, fnlwgt, hours_per_week
            INTO NAME f VALUE v)
      UNION ALL
      SELECT record_id, col || '=' || vocab.val, (cat.val = vocab.val)::DOUBLE
      FROM cat JOIN vocab USING (col) WHERE pos < k),
z AS (SELECT record_id, f, (v - avg(v) OVER w) / stddev_samp(v) OVER w AS v FROM x WINDOW w AS (PARTITION BY f)),
design AS MATERIALIZED (
      SELECT record_id, (label = '>50K')::DOUBLE AS y, list_prepend(1.0::DOUBLE, list(v ORDER BY f)) AS zs
      FROM z JOIN t USING (record_id) GROUP BY record_id, label),
gd(it, w) AS (
      SELECT 0, list_resize([0.0::DOUBLE], (SELECT max(len(zs)) FROM design), 0.0::DOUBLE)
      UNION ALL
      SELECT it + 1, list(wj - {_GD_STEP_SIZE} * (g + CASE WHEN j = 1 THEN 0 ELSE 0.01 * wj END) ORDER BY j)
      FROM (SELECT it, j, any_value(wj) AS wj, avg(err * zj) AS g
            FROM (SELECT it, generate_subscripts(zs, 1) AS j, unnest(zs) AS zj, unnest(w) AS wj, err
                  FROM (SELECT it, w, zs, 1 / (1 + exp(-list_dot_product(w, zs))) - y AS err
                        FROM gd, design WHERE it < {_GD_STEPS}))
            GROUP BY it, j)
      GROUP BY it),
scored AS (SELECT t.record_id, t.label, 1 / (1 + exp(-list_dot_product(gd.w, d.zs))) AS p,
                  CASE WHEN 1 / (1 + exp(-list_dot_product(gd.w, d.zs))) > 0.5 THEN '>50K' ELSE '<=50K' END AS predicted
           FROM design d JOIN t USING (record_id), gd WHERE gd.it = {_GD_STEPS}),
cells AS (SELECT count_if(label = '<=50K' AND predicted = '<=50K') AS tn,
                 count_if(label = '<=50K' AND predicted = '>50K') AS fp,
                 count_if(label = '>50K' AND predicted = '<=50K') AS fn,
                 count_if(label = '>50K' AND predicted = '>50K') AS tp FROM scored)
"""

CONFUSION_MATRIX_SQL = f"""
WITH RECURSIVE {_SCORED_CTE}
SELECT label AS actual, predicted, count(*)::BIGINT AS n FROM scored GROUP BY ALL
"""

PREDICTION_DISTRIBUTION_SQL = f"""
WITH RECURSIVE {_SCORED_CTE}
SELECT CASE WHEN predicted = '>50K' THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction, count(*)::BIGINT AS n
FROM scored GROUP BY ALL
"""

CONFUSION_TOTALS_SQL = f"""
WITH RECURSIVE {_SCORED_CTE}
SELECT actual, predicted, n::BIGINT AS n FROM (
  SELECT '<=50K' AS actual, '<=50K' AS predicted, tn AS n FROM cells
  UNION ALL SELECT '<=50K', '>50K', fp FROM cells
  UNION ALL SELECT '>50K', '<=50K', fn FROM cells
  UNION ALL SELECT '>50K', '>50K', tp FROM cells
  UNION ALL SELECT '<=50K', NULL, tn + fp FROM cells
  UNION ALL SELECT '>50K', NULL, fn + tp FROM cells
  UNION ALL SELECT NULL, '<=50K', tn + fn FROM cells
  UNION ALL SELECT NULL, '>50K', fp + tp FROM cells
  UNION ALL SELECT NULL, NULL, tn + fp + fn + tp FROM cells)
"""

CLASS_RECALL_SQL = f"""
WITH RECURSIVE {_SCORED_CTE}
SELECT label, n_actual::BIGINT AS n_actual, n_correct::BIGINT AS n_correct,
       CASE WHEN n_actual > 0 THEN n_correct::DOUBLE / n_actual END AS recall
FROM (SELECT '<=50K' AS label, tn + fp AS n_actual, tn AS n_correct FROM cells
      UNION ALL SELECT '>50K', fn + tp, tp FROM cells)
"""

CLASS_PRECISION_SQL = f"""
WITH RECURSIVE {_SCORED_CTE}
SELECT label, n_predicted::BIGINT AS n_predicted, n_correct::BIGINT AS n_correct,
       CASE WHEN n_predicted > 0 THEN n_correct::DOUBLE / n_predicted END AS precision
FROM (SELECT '<=50K' AS label, tn + fn AS n_predicted, tn AS n_correct FROM cells
      UNION ALL SELECT '>50K', fp + tp, tp FROM cells)
"""

ACCURACY_SQL = f"""
WITH RECURSIVE {_SCORED_CTE}
SELECT avg((predicted = label)::DOUBLE) AS accuracy FROM scored
"""

THRESHOLD_UNCERTAINTY_SQL = f"""
WITH RECURSIVE {_SCORED_CTE}
SELECT count(*)::BIGINT AS n, count_if(abs(p - 0.5) <= 0.05)::BIGINT AS n_uncertain,
       count_if(abs(p - 0.5) <= 0.05)::DOUBLE / count(*) AS share
FROM scored
"""

THRESHOLD_SWEEP_SQL = f"""
WITH RECURSIVE {_SCORED_CTE},
grid AS (SELECT round(0.05 * i, 2)::DOUBLE AS threshold FROM range(1, 20) r(i)),
c AS (SELECT threshold,
             count_if(label = '<=50K' AND p <= threshold) AS tn, count_if(label = '<=50K' AND p > threshold) AS fp,
             count_if(label = '>50K' AND p <= threshold) AS fn, count_if(label = '>50K' AND p > threshold) AS tp
      FROM grid, scored GROUP BY threshold)
SELECT threshold, tn::BIGINT AS tn, fp::BIGINT AS fp, fn::BIGINT AS fn, tp::BIGINT AS tp,
       CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) END AS recall
FROM c
"""

# Requests scored with the SQL model above: cleaned predictors, scorable when all six are present
# and every category is in the training dictionary; features standardized with the training means
# and deviations.
_REQUESTS_SCORED_CTE = f"""
{_SCORED_CTE},
stats AS (SELECT f, avg(v) AS mu, stddev_samp(v) AS sd FROM x GROUP BY f),
ford AS (SELECT f, row_number() OVER (ORDER BY f) + 1 AS j FROM stats),
r AS (SELECT request_id, {_clean_select()} FROM (SELECT DISTINCT ON (request_id) * FROM scoring_requests)),
rs AS (SELECT *, coalesce(age IS NOT NULL AND fnlwgt IS NOT NULL AND hours_per_week IS NOT NULL
                  AND sex IN (SELECT val FROM vocab WHERE col = 'sex')
                  AND workclass IN (SELECT val FROM vocab WHERE col = 'workclass')
                  AND education IN (SELECT val FROM vocab WHERE col = 'education'), false) AS scorable
       FROM r),
rcat AS (UNPIVOT (SELECT request_id, sex, workclass, education FROM rs WHERE scorable)
         ON sex, workclass, education INTO NAME col VALUE val),
rx AS (SELECT request_id, f, v::DOUBLE AS v
       FROM (UNPIVOT (SELECT request_id, age, fnlwgt, hours_per_week FROM rs WHERE scorable)
             ON age, fnlwgt, hours_per_week INTO NAME f VALUE v)
       UNION ALL
       SELECT request_id, col || '=' || vocab.val, (rcat.val = vocab.val)::DOUBLE
       FROM rcat JOIN vocab USING (col) WHERE pos < k),
rm AS (SELECT rx.request_id, any_value(gd.w[1]) + sum(gd.w[ford.j] * (rx.v - stats.mu) / stats.sd) AS m
       FROM rx JOIN stats USING (f) JOIN ford USING (f), gd WHERE gd.it = {_GD_STEPS} GROUP BY rx.request_id),
request_preds AS (
       SELECT rs.request_id,
              CASE WHEN NOT rs.scorable THEN NULL
                   WHEN 1 / (1 + exp(-rm.m)) > 0.5 THEN '>50K' ELSE '<=50K' END AS predicted_label
       FROM rs LEFT JOIN rm USING (request_id))
"""

DECODED_PREDICTION_SUMMARY_SQL = f"""
WITH RECURSIVE {_REQUESTS_SCORED_CTE}
SELECT predicted_label, count(*)::BIGINT AS n FROM request_preds GROUP BY predicted_label
"""

PREDICTION_SHARES_SQL = f"""
WITH RECURSIVE {_REQUESTS_SCORED_CTE},
classes AS (SELECT '<=50K' AS predicted_label UNION ALL SELECT '>50K'),
counts AS (SELECT c.predicted_label, count(p.request_id) AS n
           FROM classes c LEFT JOIN request_preds p USING (predicted_label) GROUP BY c.predicted_label)
SELECT predicted_label, n::BIGINT AS n,
       CASE WHEN sum(n) OVER () > 0 THEN n::DOUBLE / sum(n) OVER () END AS share
FROM counts
"""

UNSEEN_CATEGORY_REPORT_SQL = f"""
WITH {_TRAINING_CTE},
r AS (SELECT DISTINCT ON (request_id) * FROM scoring_requests),
cells AS (SELECT 'sex' AS column_name, sex AS raw_value, {_category('sex', SEX)} AS cleaned FROM r
          UNION ALL SELECT 'workclass', workclass, {_category('workclass', WORKCLASS)} FROM r
          UNION ALL SELECT 'education', education, {_category('education', EDUCATION)} FROM r),
known AS (SELECT DISTINCT 'sex' AS column_name, sex AS cleaned FROM t
          UNION ALL SELECT DISTINCT 'workclass', workclass FROM t
          UNION ALL SELECT DISTINCT 'education', education FROM t)
SELECT c.column_name, c.raw_value, count(*)::BIGINT AS n_requests
FROM cells c LEFT JOIN known k ON c.column_name = k.column_name AND c.cleaned = k.cleaned
WHERE c.raw_value IS NOT NULL AND {_strip('c.raw_value')} NOT IN ('', '?') AND k.cleaned IS NULL
GROUP BY c.column_name, c.raw_value
"""

_COMPARED = ("age", "area_id", "collected_at", "education", "fnlwgt", "hours_per_week", "label", "note", "sex", "workclass")

RECORD_REVISION_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM census_records),
k AS (SELECT record_id, count(*) AS n_versions, min(loaded_at) AS first_at, max(loaded_at) AS last_at,
             list_filter([{", ".join(
                 f"CASE WHEN count(DISTINCT {c}) + (bool_or({c} IS NULL))::INTEGER > 1 THEN '{c}' END"
                 for c in _COMPARED)}], lambda x: x IS NOT NULL) AS changed
      FROM v GROUP BY record_id HAVING count(*) > 1)
SELECT record_id, n_versions::BIGINT AS n_versions, timezone('UTC', first_at) AS first_loaded_at,
       timezone('UTC', last_at) AS last_loaded_at, changed AS changed_columns,
       list_contains(changed, 'label') AS label_changed
FROM k
"""

SORT_MULTI_KEY_SQL = """
SELECT row_number() OVER (ORDER BY label NULLS FIRST, age NULLS FIRST, record_id NULLS FIRST,
                                   loaded_at NULLS FIRST)::BIGINT AS position,
       label, age, record_id, timezone('UTC', loaded_at) AS loaded_at
FROM census_records
"""

_SQL_TYPE_NAMES = """CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                     WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                     WHEN 'TIMESTAMP' THEN 'timestamp' WHEN 'BOOLEAN' THEN 'boolean'
                     WHEN 'DOUBLE' THEN 'double' ELSE lower(column_type) END"""

SCHEMA_REPORT_SQL = f"""
SELECT (row_number() OVER ())::INTEGER AS position, column_name, {_SQL_TYPE_NAMES} AS data_type,
       "null" = 'YES' AS nullable
FROM (DESCRIBE census_records)
"""

_NUMERIC_PROFILED = ("age", "fnlwgt", "hours_per_week")

EXPLORE_CENSUS_DATA_SQL = f"""
WITH cols AS (SELECT (row_number() OVER ())::INTEGER AS position, column_name, {_SQL_TYPE_NAMES} AS data_type
              FROM (DESCRIBE census_records)),
nulls AS (UNPIVOT (SELECT {", ".join(
    f"count(*) - count({c}) AS {c}" for c in (
        "record_id", "area_id", "age", "sex", "workclass", "fnlwgt", "education", "hours_per_week",
        "label", "collected_at", "loaded_at", "note"))} FROM census_records)
          ON COLUMNS(*) INTO NAME column_name VALUE n_null),
nums AS ({" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}::DOUBLE) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END AS stddev, "
    f"min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM census_records" for c in _NUMERIC_PROFILED)})
SELECT c.position, c.column_name, c.data_type, n.n_null::BIGINT AS n_null, m.n::BIGINT AS n, m.mean, m.stddev,
       m.min, m.max
FROM cols c JOIN nulls n USING (column_name) LEFT JOIN nums m USING (column_name)
"""

_DICTIONARY_CTE = f"""
{_TRAINING_CTE},
tcat AS (UNPIVOT (SELECT record_id, sex, workclass, education FROM t) ON sex, workclass, education
         INTO NAME col VALUE val),
dict AS (SELECT col, val, row_number() OVER (PARTITION BY col ORDER BY count(*) DESC, val) AS pos,
                count(*) OVER (PARTITION BY col) AS k FROM tcat GROUP BY col, val)
"""

ONE_HOT_ENCODE_SQL = f"""
WITH {_DICTIONARY_CTE}
SELECT tcat.record_id, tcat.col || '=' || dict.val AS feature, (tcat.val = dict.val)::DOUBLE AS value
FROM tcat JOIN dict USING (col) WHERE dict.pos < dict.k
"""

ASSEMBLE_FEATURES_SQL = f"""
WITH {_DICTIONARY_CTE},
slots AS (SELECT tcat.record_id,
                 CASE tcat.col WHEN 'sex' THEN 1 WHEN 'workclass' THEN 2 ELSE 3 END AS col_order,
                 dict.pos, (tcat.val = dict.val)::DOUBLE AS value
          FROM tcat JOIN dict USING (col) WHERE dict.pos < dict.k),
indicators AS (SELECT record_id, list(value ORDER BY col_order, pos) AS ind FROM slots GROUP BY record_id)
SELECT t.record_id,
       list_concat([t.age::DOUBLE, t.fnlwgt::DOUBLE, t.hours_per_week::DOUBLE], i.ind) AS features,
       t.label
FROM t JOIN indicators i USING (record_id)
"""

DECODE_PREDICTION_SQL = f"""
WITH RECURSIVE {_REQUESTS_SCORED_CTE}
SELECT request_id,
       CASE predicted_label WHEN '>50K' THEN 1.0 WHEN '<=50K' THEN 0.0 END::DOUBLE AS prediction,
       predicted_label
FROM request_preds
"""
