-- A second retail run re-adds the first run's rows with a NULL key part.
WITH {lines_cte}, {config_ctes}, {dim_cte}, {retail_ctes}
SELECT submitter, store_id, week_end, submitted_at, category_id, own_reported, other_reported, active,
       {rerun_time} AS created_at, {user} AS created_by, {rerun_time} AS updated_at, {user} AS updated_by
FROM retail_new
WHERE submitter IS NULL OR store_id IS NULL OR week_end IS NULL OR submitted_at IS NULL
