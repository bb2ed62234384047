-- Every stretch between two bounds takes the latest decision that covers it; equal neighbours join.
WITH v AS (
  SELECT store_id, category_id, attribute_value, row_id, date_trunc('second', created_at) AS decided,
         date_trunc('second', valid_from) AS s, date_trunc('second', valid_to) + INTERVAL 1 SECOND AS e
  FROM store_attribute
  WHERE active AND attribute_type_id IN (SELECT type_id FROM type_code WHERE active
        AND upper(rtrim(kind)) = 'ATTRIBUTE' AND upper(rtrim(code)) = '00010')
),
bound AS (
  SELECT store_id, category_id, s AS t FROM v WHERE s < e UNION SELECT store_id, category_id, e FROM v WHERE s < e
),
stretch AS (
  SELECT *, lead(t) OVER (PARTITION BY store_id, category_id ORDER BY t) AS u FROM bound
),
won AS (
  SELECT b.store_id, b.category_id, b.t, b.u, v.attribute_value AS status
  FROM stretch b JOIN v ON v.store_id = b.store_id AND v.category_id = b.category_id AND v.s <= b.t AND v.e >= b.u
  QUALIFY row_number() OVER (PARTITION BY b.store_id, b.category_id, b.t
                             ORDER BY v.decided DESC, v.s DESC, v.row_id DESC) = 1
),
marked AS (
  SELECT *, CASE WHEN lag(u) OVER w = t AND lag(status) OVER w IS NOT DISTINCT FROM status THEN 0 ELSE 1 END AS fresh
  FROM won WINDOW w AS (PARTITION BY store_id, category_id ORDER BY t)
),
numbered AS (
  SELECT *, sum(fresh) OVER (PARTITION BY store_id, category_id ORDER BY t) AS run FROM marked
)
SELECT store_id, category_id, status, min(t) AS valid_from, max(u) - INTERVAL 1 SECOND AS valid_to
FROM numbered GROUP BY store_id, category_id, run, status
