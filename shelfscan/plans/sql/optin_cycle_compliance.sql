-- Every Saturday up to the run date on which a store is opted in, beside what it reported for that week.
WITH {config_ctes}, {scope_cte}, {mm_cte},
week AS (
  SELECT p.period_id, p.code, p.start_at, CAST(d AS TIMESTAMP) AS sat
  FROM mm p, unnest(generate_series(CAST(p.start_at AS DATE), CAST(p.end_at AS DATE), INTERVAL 1 DAY)) AS g(d)
  WHERE dayofweek(d) = 6 AND d <= {run_date}
),
due AS (
  SELECT DISTINCT e.store_id, s.category_id, w.period_id, w.code, w.start_at, w.sat
  FROM week w JOIN initiative i ON i.active AND w.sat BETWEEN i.end_sell_at AND i.end_at
    AND i.type_id IN (SELECT type_id FROM type_code WHERE active
          AND upper(rtrim(kind)) = 'INITIATIVE' AND upper(rtrim(code)) = '00017')
    AND i.subtype_id IN (SELECT type_id FROM type_code WHERE active
          AND upper(rtrim(kind)) = 'INITIATIVE_SUBTYPE' AND upper(rtrim(code)) = '00015')
  JOIN scope s ON s.company_id = i.company_id
  JOIN store_enrolment e ON e.initiative_id = i.initiative_id AND e.brand_company_id = i.company_id AND e.active
    AND upper(rtrim(e.status)) = 'VALID' AND w.sat BETWEEN e.valid_from AND e.valid_to
),
rep AS (
  SELECT store_id, category_id, CAST(week_end AS DATE) AS day, bool_or(own_reported) AND bool_or(other_reported) AS complete
  FROM retail_reporting WHERE active GROUP BY ALL
)
SELECT d.store_id, d.category_id, d.period_id, d.code AS period_code, d.start_at AS period_start, count(*) AS due_weeks,
       count(rep.day) AS reported_weeks, count(*) FILTER (WHERE rep.complete) AS complete_weeks
FROM due d LEFT JOIN rep ON rep.store_id = d.store_id AND rep.category_id = d.category_id AND rep.day = CAST(d.sat AS DATE)
GROUP BY ALL
