-- Distinct active lines of each feed as one bag.
WITH {lines_cte}
SELECT submitter, store_id, week_end, submitted_at, material_id FROM lines
