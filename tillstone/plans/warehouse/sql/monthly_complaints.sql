SELECT product, left(date_received::VARCHAR, 7) AS year_month, count(*) AS complaint_count
FROM stored_complaints GROUP BY ALL
