WITH runs AS (
    SELECT *, step - dense_rank() OVER (PARTITION BY name_orig ORDER BY step) AS run
    FROM payments WHERE name_orig IS NOT NULL AND step IS NOT NULL
)
SELECT name_orig AS account_name, min(step) AS first_step, max(step) AS last_step,
       count(*) AS payment_count, coalesce(sum(amount), 0) AS total_amount,
       count(*) FILTER (is_fraud = 1) AS fraud_count
FROM runs GROUP BY name_orig, run HAVING count(*) >= 4
