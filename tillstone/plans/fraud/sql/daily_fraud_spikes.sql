WITH dated AS (
    SELECT (step - 1) // 24 + 1 AS sim_day, source_id, is_fraud FROM payments WHERE step IS NOT NULL
), days AS (
    SELECT sim_day, count(source_id) AS volume, count(*) FILTER (is_fraud = 1) AS fraud_count
    FROM (SELECT unnest(generate_series(min(sim_day), max(sim_day))) AS sim_day FROM dated)
    LEFT JOIN dated USING (sim_day) GROUP BY sim_day
)
SELECT *, volume * sum(fraud_count) OVER week / nullif(sum(volume) OVER week, 0) AS expected_frauds,
       coalesce(fraud_count > 2 * expected_frauds, false) AS is_spike
FROM days WINDOW week AS (ORDER BY sim_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
