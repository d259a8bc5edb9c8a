SELECT 'v_monthly_volume' AS view_name,
       count(DISTINCT (transaction_type_id, (step - 1) // 24)) AS row_count,
       count(*) AS covered_rows
FROM stored_facts SEMI JOIN stored_steps USING (step)
UNION ALL
SELECT 'v_fraud_by_type', count(DISTINCT [transaction_type_id]), count(*) FROM stored_facts
UNION ALL
SELECT 'v_monthly_complaints', count(DISTINCT (product, last_day(date_received))), count(*)
FROM stored_complaints
UNION ALL
SELECT 'v_balance_anomalies', count(*), count(*)
FROM stored_facts WHERE NOT is_fraud AND abs(old_balance_sender - new_balance_sender) > 0.01
