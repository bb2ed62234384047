-- Enrolments entered more than once under different ids.
SELECT store_id, initiative_id, valid_from, list_sort(list(enrolment_id)) AS enrolment_ids,
       count(*) AS copies
FROM store_enrolment
GROUP BY store_id, initiative_id, brand_company_id, upper(rtrim(status)), valid_from, valid_to, active
HAVING count(*) >= 2
