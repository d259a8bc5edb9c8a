WITH loadable AS (
    SELECT * FROM payments
    WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL
), drains AS (
    SELECT oldbalance_org - newbalance_orig AS d, amount, is_fraud
    FROM loadable WHERE d IS NOT NULL
)
SELECT count(*) AS drain_rows, avg((abs(d) > 1)::INT) * 100 AS drain_pct,
       avg((abs(d - amount) > 1)::INT) * 100 AS residual_pct
FROM drains
