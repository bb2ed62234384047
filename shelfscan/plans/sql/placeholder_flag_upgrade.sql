-- Matched rows upgraded by any submitter's placeholders.
WITH {lines_cte}, {config_ctes}, {dim_cte}, {retail_ctes}
SELECT * FROM up
