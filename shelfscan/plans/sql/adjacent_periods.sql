-- Previous and next month of every month period.
WITH {mm_cte}
SELECT m.period_id, m.code, p.code AS prev_code, n.code AS next_code
FROM mm m
LEFT JOIN mm p ON p.period_type_id = m.period_type_id
     AND m.start_at - INTERVAL 1 DAY BETWEEN p.start_at AND p.end_at
LEFT JOIN mm n ON n.period_type_id = m.period_type_id
     AND m.end_at + INTERVAL 1 DAY BETWEEN n.start_at AND n.end_at
