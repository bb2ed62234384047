-- Rows the submitter load appends, matched feed first.
WITH {submitter_ctes}
SELECT submitter, week_end, submitted_at, active, {run_time} AS created_at, {user} AS created_by,
       {run_time} AS updated_at, {user} AS updated_by
FROM sub_new
