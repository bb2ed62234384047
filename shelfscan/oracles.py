"""Expected-result SQL (DuckDB dialect) for the reports, used as independent checks.

Each ``plans/sql/<report>.sql`` states, stage by stage, what the report of
the same name in ``shelfscan.jobs`` returns, over the input tables
registered as views under their own names. The SQL reads the scan config
with regular expressions, which is enough for well-formed configuration
documents; the Spark jobs parse it properly. Placeholders in braces are
the default run parameters of ``shelfscan.jobs`` and shared fragments.
"""

from __future__ import annotations

import os

from shelfscan import jobs

SQL_DIR = os.path.join(os.path.dirname(__file__), "plans", "sql")


def _attr(name: str) -> str:
    return (f"CASE WHEN regexp_matches(tag, '\\s{name}\\s*=') "
            f"THEN regexp_extract(tag, '\\s{name}\\s*=\\s*\"([^\"]*)\"', 1) END")


def _config_ctes(where: str) -> str:
    return f"""
cfg_doc AS (
  SELECT setting_id, xml FROM system_setting WHERE {where} AND xml IS NOT NULL
),
cfg_tags AS (
  SELECT setting_id, regexp_extract_all(xml, '<Config(\\s[^>]*)?/?>') AS tags FROM cfg_doc
  WHERE rtrim(xml) LIKE '%>'
),
cfg_nodes AS (
  SELECT setting_id, node_index, tags[node_index] AS tag
  FROM (SELECT setting_id, tags, unnest(generate_series(1, len(tags))) AS node_index FROM cfg_tags)
),
cfg_text AS (
  SELECT setting_id, node_index,
         {_attr('CategoryCompanyObjectCode')} AS code,
         {_attr('OPCOMaterialID')} AS own_text,
         {_attr('AOMMaterialID')} AS other_text,
         {_attr('FirstChainSubmittedDate')} AS cutoff_text
  FROM cfg_nodes
)"""


# The active scan config, typed and resolved to its category (CTE ``config``).
CONFIG_CTE = _config_ctes("active AND name = 'SCAN-UNMATCHED-MATERIALID'") + """,
config AS (
  SELECT t.node_index, t.code,
         CASE WHEN t.own_text IS NULL THEN NULL WHEN t.own_text = '' THEN 0
              ELSE CAST(trim(t.own_text) AS BIGINT) END AS own_material_id,
         CASE WHEN t.other_text IS NULL THEN NULL WHEN t.other_text = '' THEN 0
              ELSE CAST(trim(t.other_text) AS BIGINT) END AS other_material_id,
         CASE WHEN trim(t.cutoff_text) <> '' THEN TRY_CAST(trim(t.cutoff_text) AS TIMESTAMP) END AS cutoff,
         c.company_id AS category_id, t.cutoff_text
  FROM cfg_text t
  LEFT JOIN company_object c ON c.active AND upper(rtrim(c.code)) = upper(rtrim(t.code))
)"""

# Categories in scope of the status refresh (CTE ``scope``), after CONFIG_CTE.
SCOPE_CTE = """
scope AS (
  SELECT t.code, cat.company_id AS category_id, par.company_id AS company_id,
         TRY_CAST(trim(t.cutoff_text) AS TIMESTAMP) AS cutoff
  FROM cfg_text t
  JOIN company_object cat ON cat.active AND upper(rtrim(cat.code)) = upper(rtrim(t.code))
  JOIN company_object par ON par.active AND upper(rtrim(par.code)) = upper(rtrim(substr(t.code, 1, 7)))
  WHERE trim(coalesce(t.cutoff_text, '')) <> ''
)"""

# Active month periods (CTE ``mm``).
MM_CTE = """
mm AS (
  SELECT c.* FROM fiscal_calendar c
  WHERE c.active AND c.period_type_id IN (
    SELECT type_id FROM type_code WHERE active AND upper(rtrim(kind)) = 'PERIOD'
      AND upper(rtrim(code)) = 'MM')
)"""

# The line set the retail load reads, distinct per feed (CTE ``lines``).
LINES_CTE = """
lines AS (
  SELECT DISTINCT 'scan_matched' AS feed, submitter, store_id, week_end, submitted_at, material_id
  FROM scan_matched WHERE active
  UNION ALL
  SELECT DISTINCT 'scan_unmatched', submitter, store_id, week_end, submitted_at, material_id
  FROM scan_unmatched WHERE active AND store_id IS NOT NULL
)"""


# Material dimension (CTE ``dim``).
DIM_CTE = """
dim AS (
  SELECT material_id, category_id, own_brand FROM sku_detail WHERE own_brand
  UNION ALL
  SELECT s.material_id, s.category_id, s.own_brand FROM sku_detail s
  WHERE s.own_brand = false
    AND NOT EXISTS (SELECT 1 FROM sku_detail o WHERE o.own_brand AND o.material_id = s.material_id)
)"""

# Matched flags (``mf``), placeholder line matches (``plm``), placeholder rows
# (``pr``) and upgraded matched rows (``up``); needs LINES, CONFIG and DIM.
RETAIL_CTES = """
mf AS (
  SELECT l.submitter, l.store_id, l.week_end, l.submitted_at, d.category_id,
         coalesce(bool_or(d.own_brand), false) AS own_reported,
         coalesce(bool_or(coalesce(NOT d.own_brand AND d.category_id IN
           (SELECT category_id FROM config WHERE category_id IS NOT NULL), false)), false) AS other_reported
  FROM lines l JOIN dim d ON l.material_id = d.material_id
  GROUP BY ALL
),
plm AS (
  SELECT l.submitter, l.store_id, l.week_end, l.submitted_at, l.material_id, c.code, c.category_id,
         coalesce(l.material_id = c.own_material_id, false) AS matched_own,
         coalesce(l.material_id = c.other_material_id, false) AS matched_other
  FROM lines l JOIN config c ON l.material_id = c.own_material_id OR l.material_id = c.other_material_id
),
pr AS (
  SELECT p.submitter, p.store_id, p.week_end, p.submitted_at, p.category_id,
         bool_or(p.matched_own) AS own_reported, bool_or(p.matched_other) AS other_reported
  FROM plm p
  WHERE NOT EXISTS (SELECT 1 FROM mf m WHERE m.store_id = p.store_id AND m.week_end = p.week_end
                      AND m.submitted_at = p.submitted_at AND m.category_id = p.category_id)
  GROUP BY ALL
),
up AS (
  SELECT m.submitter, m.store_id, m.week_end, m.submitted_at, m.category_id,
         m.own_reported OR EXISTS (SELECT 1 FROM plm p WHERE p.matched_own AND p.store_id = m.store_id
             AND p.week_end = m.week_end AND p.submitted_at = m.submitted_at
             AND p.category_id = m.category_id) AS own_reported,
         m.other_reported OR EXISTS (SELECT 1 FROM plm p WHERE p.matched_other AND p.store_id = m.store_id
             AND p.week_end = m.week_end AND p.submitted_at = m.submitted_at
             AND p.category_id = m.category_id) AS other_reported
  FROM mf m
),
retail_new AS (
  SELECT c.*, true AS active FROM (SELECT * FROM up UNION ALL SELECT * FROM pr) c
  WHERE NOT EXISTS (SELECT 1 FROM retail_reporting r WHERE r.active AND r.submitter = c.submitter
                      AND r.store_id = c.store_id AND r.week_end = c.week_end
                      AND r.submitted_at = c.submitted_at)
)"""

# Submitter load: rows added by each feed (CTE ``sub_new`` with ``feed``).
SUBMITTER_CTES = """
t_active AS (SELECT submitter, week_end, submitted_at FROM submitter_reporting WHERE active),
f1 AS (SELECT DISTINCT submitter, week_end, submitted_at, active FROM scan_matched),
new1 AS (
  SELECT * FROM f1 WHERE NOT (f1.active IS TRUE AND EXISTS (
    SELECT 1 FROM t_active t WHERE t.submitter = f1.submitter AND t.week_end = f1.week_end
      AND t.submitted_at = f1.submitted_at))
),
grown AS (
  SELECT * FROM t_active UNION ALL SELECT submitter, week_end, submitted_at FROM new1 WHERE active
),
f2 AS (SELECT DISTINCT submitter, week_end, submitted_at, active FROM scan_unmatched),
new2 AS (
  SELECT * FROM f2 WHERE NOT (f2.active IS TRUE AND EXISTS (
    SELECT 1 FROM grown t WHERE t.submitter = f2.submitter AND t.week_end = f2.week_end
      AND t.submitted_at = f2.submitted_at))
),
sub_new AS (
  SELECT 'scan_matched' AS feed, * FROM new1 UNION ALL SELECT 'scan_unmatched', * FROM new2
)"""

# Status refresh stages at the run date: ``sc`` (sales cycle), ``fs`` (first
# submissions), ``op`` (opt-ins), ``st`` (status), ``attr``, ``ch`` (changes),
# ``eff`` (effective dates), ``closed``, ``opened``; needs CONFIG, SCOPE, MM
# and a ``retail`` CTE.
STATUS_CTES = """
qtr AS (
  SELECT c.* FROM fiscal_calendar c WHERE c.period_type_id IN (
    SELECT type_id FROM type_code WHERE active AND upper(rtrim(kind)) = 'PERIOD'
      AND upper(rtrim(code)) = 'QTR')
),
sc AS (
  SELECT m.code AS cycle_code, m.start_at AS cycle_start, m.end_at AS cycle_end,
         q.start_at AS quarter_start, pq.start_at AS prev_quarter_start,
         pq.end_at AS prev_quarter_end, nc.start_at AS next_cycle_start
  FROM mm m
  JOIN qtr q ON m.end_at BETWEEN q.start_at AND q.end_at
  JOIN fiscal_calendar pq ON pq.active AND pq.period_type_id = q.period_type_id
       AND q.start_at - INTERVAL 1 DAY BETWEEN pq.start_at AND pq.end_at
  JOIN fiscal_calendar nc ON nc.active AND nc.period_type_id = m.period_type_id
       AND m.end_at + INTERVAL 1 DAY BETWEEN nc.start_at AND nc.end_at
  WHERE {run_date} BETWEEN m.start_at AND m.end_at
),
fs AS (
  SELECT r.store_id, s.company_id, r.category_id, min(r.submitted_at) AS first_submitted_at
  FROM retail r JOIN scope s ON r.category_id = s.category_id AND r.submitted_at >= s.cutoff
  WHERE r.active
  GROUP BY ALL
),
ini AS (
  SELECT i.* FROM initiative i
  WHERE i.active AND {run_date} BETWEEN i.end_sell_at AND i.end_at
    AND i.type_id IN (SELECT type_id FROM type_code WHERE active
          AND upper(rtrim(kind)) = 'INITIATIVE' AND upper(rtrim(code)) = '00017')
    AND i.subtype_id IN (SELECT type_id FROM type_code WHERE active
          AND upper(rtrim(kind)) = 'INITIATIVE_SUBTYPE' AND upper(rtrim(code)) = '00015')
),
op AS (
  SELECT DISTINCT e.store_id, s.category_id
  FROM scope s JOIN ini ON ini.company_id = s.company_id
  JOIN store_enrolment e ON e.initiative_id = ini.initiative_id
       AND e.brand_company_id = ini.company_id AND e.active
       AND upper(rtrim(e.status)) = 'VALID' AND {run_date} BETWEEN e.valid_from AND e.valid_to
),
st AS (
  SELECT fs.store_id, fs.company_id, fs.category_id, fs.first_submitted_at,
         CASE WHEN op.store_id IS NULL THEN 'S'
              WHEN fs.first_submitted_at >= sc.cycle_start THEN 'O'
              WHEN fs.first_submitted_at BETWEEN sc.prev_quarter_start AND sc.prev_quarter_end THEN 'T'
              WHEN fs.first_submitted_at < sc.prev_quarter_start THEN 'C' END AS status
  FROM fs CROSS JOIN sc
  LEFT JOIN op ON op.store_id = fs.store_id AND op.category_id = fs.category_id
),
attr AS (
  SELECT type_id FROM type_code WHERE active AND upper(rtrim(kind)) = 'ATTRIBUTE'
    AND upper(rtrim(code)) = '00010'
),
cur AS (
  SELECT * FROM history WHERE active AND attribute_type_id IN (SELECT type_id FROM attr)
    AND {run_date} BETWEEN valid_from AND valid_to
),
ch AS (
  SELECT h.row_id AS replaced_row_id, st.store_id, st.category_id, st.status
  FROM st LEFT JOIN cur h ON h.store_id = st.store_id AND h.category_id = st.category_id
  WHERE st.status <> coalesce(h.attribute_value, '')
),
eff AS (
  SELECT ch.*, CASE WHEN ch.status IN ('S', 'O', 'T') THEN {run_date}
                    WHEN ch.status = 'C' THEN CASE WHEN CAST({run_date} AS DATE) = CAST(sc.cycle_start AS DATE)
                                                   THEN sc.cycle_start ELSE sc.next_cycle_start END
               END AS effective_from
  FROM ch CROSS JOIN sc
),
closed AS (
  SELECT h.row_id, h.store_id, h.category_id, h.attribute_type_id, h.attribute_value, h.valid_from,
         e.eff - INTERVAL 1 SECOND AS valid_to, h.active, h.created_at, h.created_by,
         {run_date} AS updated_at, {user} AS updated_by
  FROM history h
  JOIN (SELECT replaced_row_id, min(effective_from) AS eff FROM eff
        WHERE replaced_row_id IS NOT NULL GROUP BY ALL) e ON e.replaced_row_id = h.row_id
  WHERE h.active
),
opened AS (
  SELECT substr(k, 1, 8) || '-' || substr(k, 9, 4) || '-' || substr(k, 13, 4) || '-'
           || substr(k, 17, 4) || '-' || substr(k, 21, 12) AS row_id,
         store_id, category_id, (SELECT max(type_id) FROM attr) AS attribute_type_id,
         status AS attribute_value, effective_from AS valid_from,
         TIMESTAMP '9999-12-31 23:59:59' AS valid_to, true AS active,
         {run_date} AS created_at, {user} AS created_by, {run_date} AS updated_at, {user} AS updated_by
  FROM (SELECT *, upper(md5(concat_ws('|', {status_run_id}, coalesce(store_id, '<null>'),
          coalesce(category_id, '<null>'), coalesce(replaced_row_id, '<null>'),
          coalesce(status, '<null>')))) AS k FROM eff)
),
new_history AS (
  SELECT * FROM history WHERE row_id NOT IN (SELECT row_id FROM closed)
  UNION ALL SELECT * FROM closed
  UNION ALL SELECT * FROM opened
)"""


def _literal(value) -> str:
    return f"TIMESTAMP '{value:%Y-%m-%d %H:%M:%S}'"


def parameters() -> dict[str, str]:
    """Placeholder values: the default run parameters and shared fragments."""
    run_day = jobs.RUN_TIME.replace(hour=0, minute=0, second=0)
    return {
        "run_time": _literal(jobs.RUN_TIME),
        "rerun_time": _literal(jobs.RERUN_TIME),
        "run_date": _literal(jobs.RUN_DATE),
        "run_day": _literal(run_day),
        "as_of": _literal(jobs.AS_OF),
        "user": f"'{jobs.RUN_USER}'",
        "interface": f"'{jobs.INTERFACE}'",
        "procedure": f"'{jobs.PROCEDURE}'",
        "late_days": str(jobs.LATE_DAYS),
        "status_run_id": f"'{jobs.STATUS_RUN_ID}'",
        "status_run_id_1": f"'{jobs.STATUS_RUN_ID}-1'",
        "status_run_id_2": f"'{jobs.STATUS_RUN_ID}-2'",
        "config_ctes": CONFIG_CTE,
        "scope_cte": SCOPE_CTE,
        "mm_cte": MM_CTE,
        "lines_cte": LINES_CTE,
        "dim_cte": DIM_CTE,
        "retail_ctes": RETAIL_CTES,
        "submitter_ctes": SUBMITTER_CTES,
        "status_ctes": STATUS_CTES,
        "all_config_ctes": _config_ctes("TRUE"),
    }


def oracle_queries() -> dict[str, str]:
    """Report name -> DuckDB SQL with parameters filled in."""
    params = parameters()
    out = {}
    for fname in sorted(os.listdir(SQL_DIR)):
        if fname.endswith(".sql") and not fname.startswith("_"):
            with open(os.path.join(SQL_DIR, fname)) as fh:
                text = fh.read()
            # A first line "-- params: a=b" takes parameter a from parameter b.
            local = dict(params)
            first = text.splitlines()[0] if text else ""
            if first.startswith("-- params:"):
                for pair in first[len("-- params:"):].split(","):
                    key, _, src = pair.strip().partition("=")
                    local[key] = params[src]
            # Fragments first: they hold parameter placeholders themselves.
            for _ in range(3):
                for key, value in local.items():
                    text = text.replace("{" + key + "}", value)
            out[fname[:-4]] = text
    return out
