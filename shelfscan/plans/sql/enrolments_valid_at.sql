-- Valid enrolments in force at the instant with their programme codes.
SELECT e.enrolment_id, e.store_id, e.initiative_id, e.brand_company_id,
       t.code AS type_code, st.code AS subtype_code,
       coalesce({as_of} BETWEEN i.end_sell_at AND i.end_at, false) AS in_window
FROM store_enrolment e
JOIN initiative i ON i.initiative_id = e.initiative_id
LEFT JOIN type_code t ON t.type_id = i.type_id
LEFT JOIN type_code st ON st.type_id = i.subtype_id
WHERE e.active AND upper(rtrim(e.status)) = 'VALID' AND {as_of} BETWEEN e.valid_from AND e.valid_to
