-- Status transitions in the history.
WITH h AS (
  SELECT * FROM store_attribute
  WHERE active AND store_id IS NOT NULL AND category_id IS NOT NULL
    AND attribute_type_id IN (SELECT type_id FROM type_code WHERE active
          AND upper(rtrim(kind)) = 'ATTRIBUTE' AND upper(rtrim(code)) = '00010')
),
t AS (
  SELECT store_id,
         lag(attribute_value) OVER w AS from_status, attribute_value AS to_status,
         lag(row_id) OVER w AS prev_id
  FROM h WINDOW w AS (PARTITION BY store_id, category_id ORDER BY valid_from, row_id)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT store_id) AS stores
FROM t WHERE prev_id IS NOT NULL
GROUP BY from_status, to_status
