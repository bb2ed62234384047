-- Rows the retail load appends.
WITH {lines_cte}, {config_ctes}, {dim_cte}, {retail_ctes}
SELECT submitter, store_id, week_end, submitted_at, category_id, own_reported, other_reported, active,
       {run_time} AS created_at, {user} AS created_by, {run_time} AS updated_at, {user} AS updated_by
FROM retail_new
