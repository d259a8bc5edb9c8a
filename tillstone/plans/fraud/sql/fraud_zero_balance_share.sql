WITH loadable AS (
    SELECT * FROM payments
    WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL
)
SELECT avg(if(newbalance_orig = 0, 100, 0)) AS pct_fraud_new_balance_orig_zero,
       avg(if(newbalance_dest = 0, 100, 0)) AS pct_fraud_new_balance_dest_zero
FROM loadable WHERE is_fraud = 1
