-- Stores and versions per category and status at the instant.
WITH v AS (
  SELECT * FROM store_attribute
  WHERE active AND {as_of} BETWEEN valid_from AND valid_to
    AND attribute_type_id IN (SELECT type_id FROM type_code WHERE active
          AND upper(rtrim(kind)) = 'ATTRIBUTE' AND upper(rtrim(code)) = '00010')
)
SELECT v.category_id, c.code AS category_code, v.attribute_value AS status,
       count(DISTINCT v.store_id) AS stores, count(*) AS versions
FROM v LEFT JOIN company_object c ON c.company_id = v.category_id
GROUP BY v.category_id, c.code, v.attribute_value
