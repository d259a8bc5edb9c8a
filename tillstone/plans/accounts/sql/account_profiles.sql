WITH loadable AS (
    SELECT * FROM payments
    WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL
), sides AS (
    SELECT *, name_orig AS account_name, name_dest AS other, true AS sent FROM loadable
    UNION ALL
    SELECT *, name_dest, name_orig, false FROM loadable
)
SELECT account_name,
       count(*) FILTER (sent) AS sent_count, coalesce(sum(amount) FILTER (sent), 0) AS sent_amount,
       count(*) FILTER (NOT sent) AS received_count,
       coalesce(sum(amount) FILTER (NOT sent), 0) AS received_amount,
       count(DISTINCT nullif(other, account_name)) AS counterparties,
       min(step) AS first_step, max(step) AS last_step,
       count(DISTINCT source_id) FILTER (is_fraud = 1) AS fraud_count
FROM sides GROUP BY account_name
