-- Active lines of both feeds per submitter and month, and how many carry a placeholder id.
WITH {config_ctes},
lines AS (SELECT * FROM scan_matched WHERE active UNION ALL SELECT * FROM scan_unmatched WHERE active),
ids AS (SELECT own_material_id AS id FROM config UNION SELECT other_material_id FROM config)
SELECT submitter, CAST(date_trunc('month', week_end) AS DATE) AS month, count(*) AS lines,
       count(ids.id) AS placeholder_lines, count(ids.id) / count(*) AS share
FROM lines LEFT JOIN ids ON ids.id = lines.material_id
GROUP BY ALL
