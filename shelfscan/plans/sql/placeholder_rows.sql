-- Placeholder-only reporting rows.
WITH {lines_cte}, {config_ctes}, {dim_cte}, {retail_ctes}
SELECT * FROM pr
