-- Flags of known products per store submission and category.
WITH {lines_cte}, {config_ctes}, {dim_cte}, {retail_ctes}
SELECT * FROM mf
