-- Scan status versions valid on each month start.
WITH {mm_cte}
SELECT h.store_id, h.category_id, m.code AS period_code, m.start_at AS period_start,
       h.attribute_value AS status, h.row_id
FROM store_attribute h
JOIN mm m ON m.start_at BETWEEN h.valid_from AND h.valid_to
WHERE h.active AND h.attribute_type_id IN (SELECT type_id FROM type_code WHERE active
        AND upper(rtrim(kind)) = 'ATTRIBUTE' AND upper(rtrim(code)) = '00010')
