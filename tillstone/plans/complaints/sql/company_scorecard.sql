WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY product, company, issue) AS issue_rows,
           count(*) OVER (PARTITION BY product, company, resolution) AS resolution_rows
    FROM stored_complaints
)
SELECT product, company, count(*) AS complaint_count,
       count(*) / sum(count(*)) OVER (PARTITION BY product) AS product_share,
       (rank() OVER (PARTITION BY product ORDER BY count(*) DESC))::INT AS company_rank,
       count(DISTINCT nullif(state, '')) AS states,
       first(issue ORDER BY issue_rows DESC, issue) AS top_issue,
       first(resolution ORDER BY resolution_rows DESC, resolution) AS top_resolution,
       max(resolution_rows) / count(*) AS top_resolution_share
FROM counted GROUP BY product, company
