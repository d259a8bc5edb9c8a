WITH loadable AS (
    SELECT * FROM payments
    WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL
)
SELECT type AS transaction_type, avg(is_fraud) * 100 AS p_fraud_given_type
FROM loadable GROUP BY type
