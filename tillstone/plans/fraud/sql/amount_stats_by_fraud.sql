WITH loadable AS (
    SELECT * FROM payments
    WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL
)
SELECT is_fraud = 1 AS is_fraud, avg(amount) AS mean_amount,
       quantile_cont(amount, 0.5) AS median_amount, quantile_cont(amount, 0.95) AS p95_amount
FROM loadable WHERE is_fraud IS NOT NULL GROUP BY ALL
