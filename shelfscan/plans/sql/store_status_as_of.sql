-- Scan status versions valid at the instant.
SELECT store_id, category_id, attribute_value, valid_from, valid_to, row_id
FROM store_attribute
WHERE active AND {as_of} BETWEEN valid_from AND valid_to
  AND attribute_type_id IN (SELECT type_id FROM type_code WHERE active
        AND upper(rtrim(kind)) = 'ATTRIBUTE' AND upper(rtrim(code)) = '00010')
