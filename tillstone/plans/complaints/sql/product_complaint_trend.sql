SELECT product, date_trunc('month', date_received)::DATE AS month_start,
       count(*) AS complaint_count,
       row_number() OVER (ORDER BY product, month_start NULLS LAST) AS row_no
FROM stored_complaints WHERE product IN ('Credit card', 'Checking or savings account')
GROUP BY product, month_start
