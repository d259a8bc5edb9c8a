WITH changes AS (
    SELECT * FROM payment_corrections
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY change_id DESC) = 1
), versions AS (
    SELECT *, true AS is_old, source_id NOT IN (SELECT source_id FROM changes) AS is_new
    FROM payments
    UNION ALL BY NAME
    SELECT *, false AS is_old, true AS is_new FROM changes WHERE voided IS NOT TRUE
)
SELECT (step - 1) // 24 + 1 AS sim_day, type AS transaction_type,
       count(*) FILTER (is_old) AS old_count, count(*) FILTER (is_new) AS new_count,
       coalesce(sum(amount) FILTER (is_old), 0) AS old_amount,
       coalesce(sum(amount) FILTER (is_new), 0) AS new_amount,
       count(*) FILTER (is_old AND is_fraud = 1) AS old_frauds,
       count(*) FILTER (is_new AND is_fraud = 1) AS new_frauds
FROM versions
WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
  AND name_orig IS NOT NULL AND name_dest IS NOT NULL
GROUP BY ALL HAVING bool_or(is_old <> is_new)
