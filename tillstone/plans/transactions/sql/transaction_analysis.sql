WITH loadable AS (
    SELECT * FROM payments
    WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL
), daily AS (
    SELECT (step - 1) // 24 + 1 AS sim_day, type AS transaction_type,
           count(*) AS volume, avg(amount) AS mean_amount
    FROM loadable GROUP BY ALL
), fraud AS (
    SELECT (step - 1) // 24 + 1 AS sim_day, count(*) AS day_fraud_count
    FROM loadable WHERE is_fraud = 1 GROUP BY ALL
)
SELECT * FROM daily LEFT JOIN fraud USING (sim_day)
