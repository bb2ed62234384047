-- params: run_date=run_day
-- Status refresh at the batch day over the retail table grown by the retail load.
WITH {lines_cte}, {config_ctes}, {dim_cte}, {retail_ctes}, {scope_cte}, {mm_cte},
history AS (SELECT * FROM store_attribute),
retail AS (
  SELECT submitter, store_id, week_end, submitted_at, category_id, own_reported, other_reported, active
  FROM retail_reporting
  UNION ALL
  SELECT submitter, store_id, week_end, submitted_at, category_id, own_reported, other_reported, active
  FROM retail_new
),
{status_ctes}
SELECT * FROM new_history
