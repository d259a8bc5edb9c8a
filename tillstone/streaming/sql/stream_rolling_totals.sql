SELECT ((step - 1) // 6 - back) * 6 + 1 AS first_step, type AS transaction_type,
       first_step + 23 AS last_step, count(*) AS volume, avg(amount) AS mean_amount,
       count(*) FILTER (is_fraud = 1) AS fraud_count
FROM payments, range(4) AS windows (back)
WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
GROUP BY first_step, type
