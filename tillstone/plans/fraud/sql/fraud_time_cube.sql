WITH loadable AS (
    SELECT * FROM payments
    WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL
)
SELECT (step - 1) // 168 + 1 AS sim_week, ((step - 1) % 24)::INT AS hour_of_day,
       type AS transaction_type, count(*) AS total_count, sum(amount) AS total_amount,
       count(*) FILTER (is_fraud = 1) AS fraud_count, fraud_count / total_count AS fraud_rate
FROM loadable GROUP BY CUBE (1, 2, 3) HAVING count(*) > 0
