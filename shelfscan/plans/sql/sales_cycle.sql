-- Calendar context of the run date.
WITH {mm_cte}, {status_ctes}
SELECT * FROM sc
