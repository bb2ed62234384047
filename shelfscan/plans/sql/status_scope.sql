-- Configured categories with a cutoff, an active category and an active parent company.
WITH {config_ctes}, {scope_cte}
SELECT code, category_id, company_id, cutoff FROM scope
