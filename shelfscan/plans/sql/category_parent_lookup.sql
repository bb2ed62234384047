-- Active categories and their parent company by code prefix.
SELECT c.company_id AS category_id, c.code AS category_code,
       p.company_id AS parent_company_id, p.code AS parent_code
FROM company_object c
LEFT JOIN company_object p ON p.active AND upper(rtrim(p.object_type)) = 'COMPANY'
     AND upper(rtrim(p.code)) = upper(rtrim(substr(c.code, 1, 7)))
WHERE c.active AND upper(rtrim(c.object_type)) = 'CATEGORY'
