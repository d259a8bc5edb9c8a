SELECT product, issue, count(*) AS issue_count,
       (rank() OVER (PARTITION BY product ORDER BY count(*) DESC))::INT AS issue_rank
FROM stored_complaints GROUP BY product, issue QUALIFY issue_rank <= 5
