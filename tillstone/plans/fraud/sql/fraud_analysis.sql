WITH loadable AS (
    SELECT * FROM payments
    WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL
), metrics (metric, metric_group, metric_value) AS (
    SELECT 'overall_fraud_rate', 'overall', avg(is_fraud) * 100 FROM loadable
    UNION ALL
    SELECT 'p_fraud_given_type', type, avg(is_fraud) * 100 FROM loadable GROUP BY type
    UNION ALL
    SELECT unnest(['mean_amount_', 'median_amount_', 'p95_amount_']) || class, class,
           unnest([avg(amount), quantile_cont(amount, 0.5), quantile_cont(amount, 0.95)])
    FROM (VALUES (1, 'fraud'), (0, 'non_fraud')) AS classes (is_fraud, class)
    LEFT JOIN loadable USING (is_fraud) GROUP BY class
    UNION ALL
    SELECT unnest(['pct_fraud_new_balance_orig_zero', 'pct_fraud_new_balance_dest_zero']), 'fraud',
           unnest([avg(if(newbalance_orig = 0, 100, 0)), avg(if(newbalance_dest = 0, 100, 0))])
    FROM loadable WHERE is_fraud = 1
)
SELECT * FROM metrics WHERE EXISTS (FROM loadable)
