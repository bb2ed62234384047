-- Failing status history rows per rule.
WITH h AS (
  SELECT * FROM store_attribute
  WHERE active AND attribute_type_id IN (SELECT type_id FROM type_code WHERE active
        AND upper(rtrim(kind)) = 'ATTRIBUTE' AND upper(rtrim(code)) = '00010')
)
SELECT row_id, store_id, category_id, 'ends_before_start' AS rule FROM h WHERE valid_to < valid_from
UNION ALL
SELECT row_id, store_id, category_id, 'bad_value' FROM h
WHERE attribute_value IS NULL OR attribute_value NOT IN ('S', 'O', 'T', 'C')
UNION ALL
SELECT a.row_id, a.store_id, a.category_id, 'several_open' FROM h a
WHERE a.valid_to = TIMESTAMP '9999-12-31 23:59:59'
  AND EXISTS (SELECT 1 FROM h b WHERE b.row_id <> a.row_id AND b.store_id = a.store_id
              AND b.category_id = a.category_id AND b.valid_to = TIMESTAMP '9999-12-31 23:59:59')
