WITH loadable AS (
    SELECT * FROM payments
    WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL
)
SELECT (step - 1) // 168 + 1 AS sim_week, count(*) AS fact_rows, count(*) AS distinct_ids,
       count(DISTINCT name_orig) AS senders, count(DISTINCT name_dest) AS receivers,
       sum(amount) AS total_amount, 0::BIGINT AS visible_at_stop
FROM loadable GROUP BY sim_week
