WITH loadable AS (
    SELECT * FROM payments
    WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL
)
SELECT (step - 1) // 24 + 1 AS sim_day, count(*) AS fraud_count
FROM loadable WHERE is_fraud = 1 GROUP BY ALL
