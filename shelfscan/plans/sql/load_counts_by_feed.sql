-- Rows each load adds, per target and feed.
WITH {lines_cte}, {config_ctes}, {dim_cte}, {retail_ctes}, {submitter_ctes}
SELECT 'submitter_reporting' AS target, 'scan_matched' AS feed,
       (SELECT count(*) FROM sub_new WHERE feed = 'scan_matched') AS rows_added
UNION ALL
SELECT 'submitter_reporting', 'scan_unmatched', (SELECT count(*) FROM sub_new WHERE feed = 'scan_unmatched')
UNION ALL
SELECT 'retail_reporting', 'both', (SELECT count(*) FROM retail_new)
