WITH counts AS (
    SELECT round(abs(oldbalance_org - newbalance_orig) * 100)::BIGINT AS threshold_cents,
           count(*) AS n, count(*) FILTER (is_fraud = 1) AS frauds
    FROM payments WHERE threshold_cents IS NOT NULL GROUP BY ALL
)
SELECT threshold_cents,
       (sum(n) OVER downwards - n)::BIGINT AS rows_above,
       (sum(frauds) OVER downwards - frauds)::BIGINT AS frauds_above,
       frauds_above / nullif(rows_above, 0) AS p_fraud,
       frauds_above / nullif(sum(frauds) OVER (), 0) AS recall_rate
FROM counts WINDOW downwards AS (ORDER BY threshold_cents DESC)
