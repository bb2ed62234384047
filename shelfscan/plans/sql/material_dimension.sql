-- Own-brand rows, else other-brand rows of materials without any own-brand row.
WITH {dim_cte}
SELECT * FROM dim
