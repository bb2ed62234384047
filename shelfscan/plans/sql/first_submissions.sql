-- Status refresh stage 'fs' at the run date.
WITH {config_ctes}, {scope_cte}, {mm_cte},
history AS (SELECT * FROM store_attribute),
retail AS (SELECT * FROM retail_reporting),
{status_ctes}
SELECT * FROM fs
