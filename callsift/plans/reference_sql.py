"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant computes one job's result directly from the base tables, as
views under their table names.  The tests run them in DuckDB and compare with
the Spark jobs.  Ratios are rounded to 6 places, as the jobs round them.
"""

from __future__ import annotations

from callsift.spec import CATEGORICAL, FEATURES, NUMERIC

_BLANKS = "' ' || chr(9) || chr(160)"


def _norm(c: str) -> str:
    return f"lower(trim({c}, {_BLANKS}))"


_ANY_NULL = " OR ".join(f"{c} IS NULL" for c in FEATURES)
_CAT_LIST = ", ".join(CATEGORICAL)
_NUM_LIST = ", ".join(NUMERIC)
_CH_COLS = (["row_id", "client_ref", "campaign_code", "called_at"] + list(FEATURES)
            + ["y", "loaded_at"])
_NORMED = ", ".join(f"{_norm(c)} AS {c}" if c in CATEGORICAL + ("y",) else c for c in _CH_COLS)
_CH_LIST = ", ".join(_CH_COLS)

# Clean call records: current version per row_id, normalized, valid.
CLEAN_CONTACTS_CTE = f"""
current_version AS (
  SELECT * FROM contact_history
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
),
normalized AS (SELECT {_NORMED} FROM current_version),
checked AS (
  SELECT *, CASE WHEN {_ANY_NULL} THEN 'null_feature'
                 WHEN age < 17 OR age > 100 THEN 'age_out_of_range'
                 WHEN duration < 0 THEN 'negative_duration'
                 WHEN y IS NOT NULL AND y NOT IN ('yes', 'no') THEN 'bad_label' END AS reason
  FROM normalized
),
clean AS (SELECT {_CH_LIST} FROM checked WHERE reason IS NULL),
labelled AS (SELECT * FROM clean WHERE y IS NOT NULL)
"""

CLEAN_CONTACTS_SQL = f"WITH {CLEAN_CONTACTS_CTE} SELECT * FROM clean"

CONTACT_QUARANTINE_SQL = f"""WITH {CLEAN_CONTACTS_CTE}
SELECT row_id, loaded_at, reason FROM checked WHERE reason IS NOT NULL"""

_CAT_AS_TEXT = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in CATEGORICAL)

NORMALIZED_CATEGORY_COUNTS_SQL = f"""
WITH cats AS (SELECT {_CAT_LIST} FROM contact_history),
long AS (SELECT column_name, raw_value FROM cats UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN ({_CAT_LIST})))
SELECT column_name, raw_value, {_norm('raw_value')} AS value, count(*) AS row_count
FROM long GROUP BY column_name, raw_value"""

CONTACT_VERSIONS_SQL = """
SELECT row_id, count(*) AS row_count, count(DISTINCT loaded_at) AS versions,
       max(loaded_at) AS last_loaded_at
FROM contact_history GROUP BY row_id HAVING count(*) > 1"""

_ALL_AS_TEXT = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in FEATURES + ("y",))
_ALL_LIST = ", ".join(FEATURES + ("y",))

CURRENT_VERSION_NULLS_SQL = f"""
WITH current_version AS (
  SELECT * FROM contact_history
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY loaded_at DESC) = 1
), as_text AS (SELECT {_ALL_AS_TEXT} FROM current_version),
long AS (SELECT column_name, value FROM as_text UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_ALL_LIST})))
SELECT column_name, count(*) AS records, count(*) - count(value) AS nulls,
       (count(*) - count(value)) / count(*) AS null_share
FROM long GROUP BY column_name"""

DISTINCT_REQUESTS_SQL = """
SELECT * FROM scoring_requests
QUALIFY row_number() OVER (PARTITION BY request_id) = 1"""

_HEADER_POS = ", ".join(
    f"nullif(nullif(f[list_position(header, '{c}')], 'NA'), '') AS {c}" for c in FEATURES + ("y",))
_INT_COLS = [c for c in FEATURES if c in ("age", "duration", "campaign", "pdays", "previous", "nr_employed")]
_DBL_COLS = [c for c in NUMERIC if c not in _INT_COLS]
_BAD_NUMBER = " OR ".join(
    [f"({c} IS NOT NULL AND NOT (regexp_full_match({c}, '[+-]?[0-9]+') "
     f"AND TRY_CAST({c} AS BIGINT) IS NOT NULL))" for c in _INT_COLS]
    + [f"({c} IS NOT NULL AND NOT regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))"
       for c in _DBL_COLS])
_TYPED = ", ".join(
    f"CAST({c} AS BIGINT) AS {c}" if c in _INT_COLS else
    f"CAST({c} AS DOUBLE) AS {c}" if c in _DBL_COLS else c for c in FEATURES + ("y",))

# CSV drops parsed line by line; ``parsed.reason`` is null for valid lines.
CSV_PARSE_CTE = f"""
lines AS (
  SELECT file_name, line_no, line,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^' || chr(65279), '')
              ELSE regexp_replace(line, '\\r$', '') END AS text
  FROM raw_csv_lines
),
headers AS (
  SELECT file_name, list_transform(string_split(text, ';'), lambda x: regexp_replace(x, '^"(.*)"$', '\\1')) AS header
  FROM lines WHERE line_no = 1
),
data AS (
  SELECT l.file_name, l.line_no, l.line, len(string_split(l.text, ';')) AS n,
         list_transform(string_split(l.text, ';'), lambda x: regexp_replace(x, '^"(.*)"$', '\\1')) AS f, h.header
  FROM lines l LEFT JOIN headers h USING (file_name)
  WHERE l.line_no > 1 AND l.text <> ''
),
located AS (SELECT file_name, line_no, line, n, {_HEADER_POS} FROM data),
parsed AS (
  SELECT *, CASE WHEN n <> 21 THEN 'field_count' WHEN {_BAD_NUMBER} THEN 'bad_number' END AS reason
  FROM located
)
"""

CSV_ROWS_SQL = f"WITH {CSV_PARSE_CTE} SELECT file_name, line_no, {_TYPED} FROM parsed WHERE reason IS NULL"

CSV_REJECTED_SQL = f"WITH {CSV_PARSE_CTE} SELECT file_name, line_no, reason, line FROM parsed WHERE reason IS NOT NULL"

# Latest agreeing report per clean record.
OUTCOME_MERGE_CTE = f"""{CLEAN_CONTACTS_CTE},
kept AS (
  SELECT u.row_id, {_norm('u.y')} AS y, u.reported_at FROM outcome_updates u
  WHERE {_norm('u.y')} IN ('yes', 'no') AND u.row_id IN (SELECT row_id FROM clean)
),
latest AS (
  SELECT row_id, reported_at, bool_or(y = 'yes') AS any_yes, bool_or(y = 'no') AS any_no,
         count(*) AS n
  FROM kept GROUP BY row_id, reported_at
  QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY reported_at DESC) = 1
),
merged AS (
  SELECT c.row_id,
         CASE WHEN l.any_yes <> l.any_no THEN CASE WHEN l.any_yes THEN 'yes' ELSE 'no' END ELSE c.y END AS y,
         coalesce(l.any_yes <> l.any_no, false) AS from_update,
         CASE WHEN l.any_yes <> l.any_no THEN l.reported_at END AS reported_at,
         c.y AS stored_y
  FROM clean c LEFT JOIN latest l USING (row_id)
)
"""

MERGED_OUTCOMES_SQL = f"WITH {OUTCOME_MERGE_CTE} SELECT row_id, y, from_update, reported_at FROM merged"

CONFLICTING_REPORTS_SQL = f"""WITH {OUTCOME_MERGE_CTE}
SELECT row_id, reported_at, n AS updates FROM latest WHERE any_yes AND any_no"""

ORPHAN_UPDATES_SQL = """
SELECT update_id, row_id, received_at FROM outcome_updates
WHERE row_id NOT IN (SELECT row_id FROM contact_history)"""

LATEST_OUTPUTS_CTE = """
latest_outputs AS (
  SELECT run_id, row_id, output_id, y_pred, scored_at FROM model_outputs
  QUALIFY row_number() OVER (PARTITION BY run_id, row_id ORDER BY scored_at DESC, output_id DESC) = 1
)"""

LATEST_OUTPUTS_SQL = f"WITH {LATEST_OUTPUTS_CTE} SELECT * FROM latest_outputs"

PAIRS_CTE = f"""{CLEAN_CONTACTS_CTE}, {LATEST_OUTPUTS_CTE},
pairs AS (
  SELECT o.run_id, o.row_id, c.y, o.y_pred, c.campaign_code
  FROM latest_outputs o JOIN labelled c USING (row_id) WHERE o.y_pred IS NOT NULL
)"""

EVALUATION_PAIRS_SQL = f"WITH {PAIRS_CTE} SELECT run_id, row_id, y, y_pred FROM pairs"

RUN_ACCURACY_SQL = f"""WITH {PAIRS_CTE}
SELECT run_id, count(*) AS pairs, count(*) FILTER (WHERE y = y_pred) AS correct,
       count(*) FILTER (WHERE y = y_pred) / count(*) AS accuracy
FROM pairs GROUP BY run_id"""

RUN_CAMPAIGN_ACCURACY_SQL = f"""WITH {PAIRS_CTE}
SELECT run_id, campaign_code, count(*) AS pairs, count(*) FILTER (WHERE y = y_pred) AS correct,
       count(*) FILTER (WHERE y = y_pred) / count(*) AS accuracy
FROM pairs GROUP BY run_id, campaign_code"""

CLASS_REPORT_CTE = f"""{PAIRS_CTE},
classes AS (SELECT DISTINCT run_id, y AS label FROM pairs UNION SELECT DISTINCT run_id, y_pred FROM pairs),
tallies AS (
  SELECT c.run_id, c.label,
         count(*) FILTER (WHERE p.y = c.label AND p.y_pred = c.label) AS tp,
         count(*) FILTER (WHERE p.y_pred = c.label) AS predicted,
         count(*) FILTER (WHERE p.y = c.label) AS support
  FROM classes c JOIN pairs p USING (run_id) GROUP BY c.run_id, c.label
),
report AS (
  SELECT run_id, label,
         CASE WHEN predicted = 0 THEN 0 ELSE tp / predicted END AS precision,
         CASE WHEN support = 0 THEN 0 ELSE tp / support END AS recall,
         CASE WHEN predicted + support = 0 THEN 0 ELSE 2 * tp / (predicted + support) END AS f1,
         support, predicted
  FROM tallies
)"""

RUN_CLASS_REPORT_SQL = f"WITH {CLASS_REPORT_CTE} SELECT * FROM report"

RUN_REPORT_AVERAGES_SQL = f"""WITH {CLASS_REPORT_CTE}
SELECT run_id, 'macro avg' AS average, avg(precision) AS precision,
       avg(recall) AS recall, avg(f1) AS f1, sum(support) AS support
FROM report GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(precision * support) / sum(support),
       sum(recall * support) / sum(support), sum(f1 * support) / sum(support),
       sum(support)
FROM report GROUP BY run_id"""

CONFUSION_CTE = f"""{CLASS_REPORT_CTE},
grid AS (SELECT a.run_id, a.label AS y, b.label AS y_pred FROM classes a JOIN classes b USING (run_id)),
matrix AS (
  SELECT g.run_id, g.y, g.y_pred, count(p.row_id) AS pairs
  FROM grid g LEFT JOIN pairs p ON p.run_id = g.run_id AND p.y = g.y AND p.y_pred = g.y_pred
  GROUP BY g.run_id, g.y, g.y_pred
)"""

RUN_CONFUSION_MATRIX_SQL = f"WITH {CONFUSION_CTE} SELECT * FROM matrix"

RUN_CONFUSION_WIDE_SQL = f"""WITH {CONFUSION_CTE}
SELECT run_id, y, sum(pairs) FILTER (WHERE y_pred = 'no') AS "no",
       sum(pairs) FILTER (WHERE y_pred = 'yes') AS "yes"
FROM matrix GROUP BY run_id, y"""

CAMPAIGN_LABEL_SHARES_SQL = f"""WITH {CLEAN_CONTACTS_CTE}
SELECT campaign_code, y AS label, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY campaign_code) AS share
FROM labelled GROUP BY campaign_code, y"""

MERGED_RUN_ACCURACY_SQL = f"""WITH {OUTCOME_MERGE_CTE}, {LATEST_OUTPUTS_CTE}
SELECT o.run_id, count(*) AS pairs, count(*) FILTER (WHERE o.y_pred = m.y) AS correct,
       count(*) FILTER (WHERE o.y_pred = m.y) / count(*) AS accuracy,
       count(*) FILTER (WHERE m.stored_y IS NULL OR m.stored_y <> m.y) AS changed
FROM latest_outputs o JOIN merged m USING (row_id)
WHERE o.y_pred IS NOT NULL AND m.y IS NOT NULL
GROUP BY o.run_id"""

VOCABULARY_CTE = f"""{CLEAN_CONTACTS_CTE},
cat_long AS (UNPIVOT (SELECT row_id, {_CAT_LIST} FROM labelled) ON {_CAT_LIST} INTO NAME column_name VALUE value),
vocabulary AS (
  SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS category_index
  FROM (SELECT DISTINCT column_name, value FROM cat_long)
),
block AS (
  SELECT column_name, pos FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(CATEGORICAL))}) t(column_name, pos)
),
block_start AS (
  SELECT b.column_name, {len(NUMERIC)} + coalesce(sum(s.n) OVER (ORDER BY b.pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM block b JOIN (SELECT column_name, count(*) AS n FROM vocabulary GROUP BY column_name) s USING (column_name)
),
slots AS (
  SELECT CAST(start + category_index AS INTEGER) AS slot, column_name, value AS category
  FROM vocabulary JOIN block_start USING (column_name)
)"""

CATEGORY_VOCABULARY_SQL = f"WITH {VOCABULARY_CTE} SELECT * FROM vocabulary"

CATEGORY_SHARES_SQL = f"""WITH {VOCABULARY_CTE}
SELECT column_name, value, count(*) AS records,
       count(*) / (SELECT count(*) FROM labelled) AS share
FROM cat_long GROUP BY column_name, value"""

SLOT_LAYOUT_SQL = f"""WITH {VOCABULARY_CTE}
SELECT * FROM (VALUES {", ".join(f"({i}, '{c}', CAST(NULL AS VARCHAR))" for i, c in enumerate(NUMERIC))})
  t(slot, column_name, category)
UNION ALL SELECT slot, column_name, category FROM slots"""

HOT_SLOTS_SQL = f"""WITH {VOCABULARY_CTE}
SELECT l.row_id, l.column_name, s.slot
FROM cat_long l JOIN slots s ON s.column_name = l.column_name AND s.category = l.value"""

REQUEST_HOT_SLOTS_SQL = f"""WITH {VOCABULARY_CTE},
requests AS (SELECT * FROM scoring_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
req_norm AS (SELECT request_id, {", ".join(f"{_norm(c)} AS {c}" for c in CATEGORICAL)} FROM requests),
req_long AS (SELECT request_id, column_name, value FROM req_norm UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_CAT_LIST})))
SELECT r.request_id, r.column_name, s.slot
FROM req_long r LEFT JOIN slots s ON s.column_name = r.column_name AND s.category = r.value"""

UNSEEN_VALUES_SQL = f"""WITH {VOCABULARY_CTE},
requests AS (SELECT * FROM scoring_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
req_long AS (
  UNPIVOT (SELECT request_id, {", ".join(f"{_norm(c)} AS {c}" for c in CATEGORICAL)} FROM requests)
  ON {_CAT_LIST} INTO NAME column_name VALUE value
)
SELECT column_name, value, count(DISTINCT request_id) AS requests
FROM req_long r WHERE NOT EXISTS (
  SELECT 1 FROM vocabulary v WHERE v.column_name = r.column_name AND v.value = r.value)
GROUP BY column_name, value"""

NONZERO_FEATURES_SQL = f"""WITH {VOCABULARY_CTE},
num_long AS (
  UNPIVOT (SELECT row_id, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC)} FROM labelled)
  ON {_NUM_LIST} INTO NAME column_name VALUE value
),
num_slot AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(NUMERIC))}) t(column_name, slot))
SELECT n.row_id, CAST(s.slot AS INTEGER) AS slot, n.value FROM num_long n JOIN num_slot s USING (column_name)
WHERE n.value <> 0
UNION ALL
SELECT l.row_id, s.slot, 1.0 FROM cat_long l JOIN slots s ON s.column_name = l.column_name AND s.category = l.value"""

LABEL_IDS_SQL = f"""WITH {CLEAN_CONTACTS_CTE}
SELECT y AS label, CAST(row_number() OVER (ORDER BY y) - 1 AS INTEGER) AS label_index, records
FROM (SELECT y, count(*) AS records FROM labelled GROUP BY y)"""

HOLDOUT_FLAGS_SQL = f"""WITH {CLEAN_CONTACTS_CTE}
SELECT row_id,
       row_number() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id)
         <= ceil(0.2 * count(*) OVER ()) AS is_test
FROM labelled"""

REFERENCE_ROWS_SQL = f"SELECT row_id, {', '.join(FEATURES)}, y FROM contact_history"

REQUEST_FEATURES_SQL = f"SELECT request_id, {', '.join(FEATURES)} FROM scoring_requests"

CONTACTS_WITHOUT_LABEL_SQL = "SELECT * EXCLUDE (y) FROM contact_history"

CONTACT_LABELS_SQL = "SELECT row_id, y FROM contact_history"

NUMERIC_AS_DOUBLE_SQL = f"""WITH {CLEAN_CONTACTS_CTE}
SELECT row_id, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in NUMERIC)} FROM clean"""

TRAIN_VOCABULARY_SQL = f"""WITH {CLEAN_CONTACTS_CTE},
flags AS (
  SELECT row_id,
         row_number() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id)
           <= ceil(0.2 * count(*) OVER ()) AS is_test
  FROM labelled
),
train_long AS (
  UNPIVOT (SELECT l.row_id, {", ".join(f"l.{c}" for c in CATEGORICAL)}
           FROM labelled l JOIN flags f USING (row_id) WHERE NOT f.is_test)
  ON {_CAT_LIST} INTO NAME column_name VALUE value
)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS category_index
FROM (SELECT DISTINCT column_name, value FROM train_long)"""

_FEATURES_AS_TEXT = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in FEATURES)

CONSTANT_FEATURES_SQL = f"""WITH {CLEAN_CONTACTS_CTE},
as_text AS (SELECT {_FEATURES_AS_TEXT} FROM labelled),
long AS (SELECT column_name, value FROM as_text
         UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(FEATURES)})))
SELECT column_name, min(value) AS value FROM long GROUP BY column_name
HAVING count(DISTINCT value) = 1 AND count(value) = count(*)"""

_COLUMNS_CTE = """
cols AS (
  SELECT column_name, CAST(ordinal_position AS INTEGER) AS ordinal, data_type
  FROM information_schema.columns WHERE table_name = 'contact_history'
)"""

FEATURE_GROUPS_SQL = f"""WITH {_COLUMNS_CTE},
feats AS (
  SELECT c.column_name,
         CASE WHEN r.role = 'categorical' THEN 'categorical' ELSE 'numeric' END AS role,
         c.ordinal
  FROM cols c LEFT JOIN feature_roles r ON r.column_name = c.column_name
  WHERE coalesce(r.role, '') NOT IN ('key', 'label', 'ignore')
)
SELECT column_name, role, ordinal,
       CAST(row_number() OVER (ORDER BY role = 'categorical', ordinal) - 1 AS INTEGER) AS group_position
FROM feats"""

COLUMN_TYPES_SQL = f"""WITH {_COLUMNS_CTE}
SELECT ordinal AS column_position, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END
         AS data_type
FROM cols"""

CLIENT_OUTCOMES_SQL = f"""WITH {CLEAN_CONTACTS_CTE}
SELECT client_ref, count(*) AS calls, count(y) AS known,
       sum(CASE WHEN y = 'yes' THEN 1 ELSE 0 END) AS yes,
       CASE WHEN count(y) = 0 THEN 0.0
            ELSE sum(CASE WHEN y = 'yes' THEN 1 ELSE 0 END) / count(y) END AS yes_share
FROM clean GROUP BY client_ref"""

CONTACT_FEATURES_SQL = f"""WITH {CLEAN_CONTACTS_CTE},
numbered AS (
  SELECT *, row_number() OVER calls AS nth, lag(called_at) OVER calls AS last_at, lag(y) OVER calls AS last_y
  FROM clean WINDOW calls AS (PARTITION BY client_ref ORDER BY called_at, row_id)
),
begun AS (
  SELECT client_ref, campaign_code, min(nth) - 1 AS calls_before, arg_min({{'t': last_at, 'y': last_y}}, nth) AS prior
  FROM numbered GROUP BY client_ref, campaign_code
)
SELECT row_id,
       row_number() OVER (PARTITION BY client_ref, campaign_code ORDER BY nth) AS campaign,
       CASE WHEN calls_before = 0 THEN 999 ELSE (epoch_us(called_at) - epoch_us(prior.t)) // 86400000000 END AS pdays,
       calls_before AS previous,
       CASE WHEN calls_before = 0 THEN 'nonexistent' WHEN prior.y = 'yes' THEN 'success'
            WHEN prior.y = 'no' THEN 'failure' ELSE 'unknown' END AS poutcome
FROM numbered JOIN begun USING (client_ref, campaign_code)"""

_DRIFT_VALUES = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {'NULL' if c in NUMERIC else '{0}'} AS category, "
    f"{f'CAST({c} AS DOUBLE)' if c in NUMERIC else 'NULL'} AS number FROM {{1}} WHERE {c} IS NOT NULL".replace("{0}", _norm(c))
    for c in FEATURES)

FEATURE_DRIFT_SQL = f"""WITH {CLEAN_CONTACTS_CTE},
requests AS (SELECT * FROM scoring_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
both_sides AS (SELECT *, 1 AS t, 0 AS r FROM ({_DRIFT_VALUES.replace("{1}", "labelled")})
               UNION ALL SELECT *, 0, 1 FROM ({_DRIFT_VALUES.replace("{1}", "requests")})),
totals AS (SELECT column_name, sum(t) AS train_values, sum(r) AS request_values FROM both_sides GROUP BY column_name),
counts AS (SELECT column_name, category, number, sum(t) AS t, sum(r) AS r FROM both_sides GROUP BY ALL),
shares AS (
  SELECT column_name, category, t / train_values - r / request_values AS apart,
         sum(t) OVER upto / train_values - sum(r) OVER upto / request_values AS apart_upto
  FROM counts JOIN totals USING (column_name)
  WINDOW upto AS (PARTITION BY column_name ORDER BY number RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
moved AS (SELECT column_name, CASE WHEN max(category) IS NULL THEN max(abs(apart_upto)) ELSE sum(abs(apart)) / 2 END AS drift
          FROM shares GROUP BY column_name)
SELECT column_name, CAST(train_values AS BIGINT) AS train_values, CAST(request_values AS BIGINT) AS request_values,
       CASE WHEN train_values > 0 AND request_values > 0 THEN drift END AS drift
FROM totals JOIN moved USING (column_name)"""

RUN_COMPARISON_SQL = f"""WITH {PAIRS_CTE}
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS common, count_if(a.y_pred = b.y_pred) AS agree,
       count_if(a.y_pred = a.y AND b.y_pred = b.y) AS both_correct, count_if(a.y_pred = a.y AND b.y_pred <> b.y) AS only_a_correct,
       count_if(a.y_pred <> a.y AND b.y_pred = b.y) AS only_b_correct, count_if(a.y_pred <> a.y AND b.y_pred <> b.y) AS neither_correct
FROM pairs a JOIN pairs b ON a.row_id = b.row_id AND a.run_id < b.run_id
GROUP BY a.run_id, b.run_id"""

_SEGMENTS = " UNION ALL ".join(
    [f"SELECT run_id, y, y_pred, '{a}' AS column_a, {a} AS value_a, NULL AS column_b, NULL AS value_b FROM described" for a in CATEGORICAL]
    + [f"SELECT run_id, y, y_pred, '{a}', {a}, '{b}', {b} FROM described"
       for i, a in enumerate(CATEGORICAL) for b in CATEGORICAL[i + 1:]])

WEAK_SEGMENTS_SQL = f"""WITH {PAIRS_CTE},
described AS (SELECT pairs.run_id, pairs.y, pairs.y_pred, {", ".join(f"clean.{c}" for c in CATEGORICAL)} FROM pairs JOIN clean USING (row_id)),
runs AS (SELECT run_id, count_if(y = y_pred) / count(*) AS of_run FROM pairs GROUP BY run_id),
segments AS (SELECT run_id, column_a, value_a, column_b, value_b, count(*) AS pairs, count_if(y = y_pred) AS correct,
                    count_if(y = y_pred) / count(*) AS accuracy FROM ({_SEGMENTS}) GROUP BY ALL),
singles AS (SELECT * FROM segments WHERE column_b IS NULL)
SELECT s.run_id, s.column_a, s.value_a, s.column_b, s.value_b, s.pairs, s.correct, s.accuracy, s.pairs * of_run - s.correct AS excess_errors
FROM segments s JOIN runs USING (run_id)
LEFT JOIN singles a ON s.column_b IS NOT NULL AND (a.run_id, a.column_a, a.value_a) = (s.run_id, s.column_a, s.value_a)
LEFT JOIN singles b ON s.column_b IS NOT NULL AND (b.run_id, b.column_a, b.value_a) = (s.run_id, s.column_b, s.value_b)
WHERE s.accuracy < of_run AND (s.column_b IS NULL OR (s.accuracy < a.accuracy AND s.accuracy < b.accuracy))"""
