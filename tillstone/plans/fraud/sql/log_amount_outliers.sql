WITH logs AS (
    SELECT *, ln(1 + amount) AS v FROM payments WHERE type IS NOT NULL AND amount >= 0
)
SELECT source_id, type AS transaction_type, amount,
       (v - avg(v) OVER own) / stddev_pop(v) OVER own AS z_score, is_fraud = 1 AS is_fraud
FROM logs WINDOW own AS (PARTITION BY type)
QUALIFY min(v) OVER own < max(v) OVER own AND abs(z_score) > 3
