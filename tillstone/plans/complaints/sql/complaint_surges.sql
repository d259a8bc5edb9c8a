WITH monthly AS (
    SELECT company, date_trunc('month', date_received)::DATE AS month_start,
           count(*) AS complaint_count
    FROM stored_complaints WHERE date_received IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, (SELECT coalesce(sum(complaint_count), 0) FROM monthly AS past
               WHERE past.company = now.company
                 AND date_diff('month', past.month_start, now.month_start) BETWEEN 1 AND 6) AS recent
    FROM monthly AS now
)
SELECT company, month_start, complaint_count, recent / 6 AS baseline
FROM compared
WHERE complaint_count >= 5 AND complaint_count * 2 > recent
  AND date_diff('month', (SELECT min(month_start) FROM monthly), month_start) >= 6
