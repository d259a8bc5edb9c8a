WITH measured AS (
    SELECT type AS transaction_type, measure_name, (step - 1) // 168 + 1 + lag AS sim_week, lag, value
    FROM payments,
         (VALUES ('amount', amount), ('balance_drain', oldbalance_org - newbalance_orig))
             AS measures (measure_name, value),
         (VALUES (0), (1)) AS lags (lag)
    WHERE type IS NOT NULL AND step IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL AND value IS NOT NULL
),
counted AS (
    SELECT transaction_type, measure_name, sim_week,
           count(*) FILTER (lag = 0) OVER weeks AS n,
           count(*) FILTER (lag = 1) OVER weeks AS previous_n,
           count(*) FILTER (lag = 0) OVER (weeks ORDER BY value) AS up_to,
           count(*) FILTER (lag = 1) OVER (weeks ORDER BY value) AS previous_up_to
    FROM measured
    WINDOW weeks AS (PARTITION BY transaction_type, measure_name, sim_week)
)
SELECT transaction_type, measure_name, sim_week, n, previous_n,
       max(abs(up_to / n - previous_up_to / previous_n)) AS ks_distance,
       1.628 * sqrt(1 / n + 1 / previous_n) AS critical_distance,
       ks_distance > critical_distance AS drifted
FROM counted
WHERE n > 0 AND previous_n > 0
GROUP BY transaction_type, measure_name, sim_week, n, previous_n
