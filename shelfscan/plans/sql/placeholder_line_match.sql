-- Lines carrying a configured placeholder id.
WITH {lines_cte}, {config_ctes}, {dim_cte}, {retail_ctes}
SELECT * FROM plm
