WITH loadable AS (
    SELECT * FROM payments
    WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL
)
SELECT quantile_cont(d, 0.75) AS p75, quantile_cont(d, 0.90) AS p90,
       quantile_cont(d, 0.95) AS p95, quantile_cont(d, 0.99) AS p99
FROM (SELECT abs(oldbalance_org - newbalance_orig) AS d FROM loadable)
