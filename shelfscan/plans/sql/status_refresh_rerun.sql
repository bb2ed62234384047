-- params: status_run_id=status_run_id_1
-- A second refresh on the same date, reading the first refresh's history.
WITH {config_ctes}, {scope_cte}, {mm_cte},
history AS (SELECT * FROM store_attribute),
retail AS (SELECT * FROM retail_reporting),
{status_ctes},
cur2 AS (
  SELECT * FROM new_history WHERE active AND attribute_type_id IN (SELECT type_id FROM attr)
    AND {run_date} BETWEEN valid_from AND valid_to
),
ch2 AS (
  SELECT h.row_id AS replaced_row_id, st.store_id, st.category_id, st.status
  FROM st LEFT JOIN cur2 h ON h.store_id = st.store_id AND h.category_id = st.category_id
  WHERE st.status <> coalesce(h.attribute_value, '')
),
eff2 AS (
  SELECT ch2.*, CASE WHEN ch2.status IN ('S', 'O', 'T') THEN {run_date}
                     WHEN ch2.status = 'C' THEN CASE WHEN CAST({run_date} AS DATE) = CAST(sc.cycle_start AS DATE)
                                                     THEN sc.cycle_start ELSE sc.next_cycle_start END
                END AS effective_from
  FROM ch2 CROSS JOIN sc
)
SELECT substr(k, 1, 8) || '-' || substr(k, 9, 4) || '-' || substr(k, 13, 4) || '-'
         || substr(k, 17, 4) || '-' || substr(k, 21, 12) AS row_id,
       store_id, category_id, (SELECT max(type_id) FROM attr) AS attribute_type_id,
       status AS attribute_value, effective_from AS valid_from,
       TIMESTAMP '9999-12-31 23:59:59' AS valid_to, true AS active,
       {run_date} AS created_at, {user} AS created_by, {run_date} AS updated_at, {user} AS updated_by
FROM (SELECT *, upper(md5(concat_ws('|', {status_run_id_2}, coalesce(store_id, '<null>'),
        coalesce(category_id, '<null>'), coalesce(replaced_row_id, '<null>'),
        coalesce(status, '<null>')))) AS k
      FROM eff2)
