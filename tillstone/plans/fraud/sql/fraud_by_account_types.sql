WITH loadable AS (
    SELECT * FROM payments
    WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL
)
SELECT if(name_orig ^@ 'M', 'Merchant', 'Customer') AS sender_type,
       if(name_dest ^@ 'M', 'Merchant', 'Customer') AS receiver_type, type AS transaction_type,
       count(*) AS total_count, count(*) FILTER (is_fraud = 1) AS fraud_count,
       fraud_count / total_count AS fraud_rate,
       coalesce(sum(amount) FILTER (is_fraud = 1), 0) AS fraud_amount,
       count(DISTINCT name_dest) AS receivers
FROM loadable GROUP BY 1, 2, 3
