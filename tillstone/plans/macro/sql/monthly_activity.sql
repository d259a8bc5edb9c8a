WITH loadable AS (
    SELECT * FROM payments
    WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL
)
SELECT step, type AS transaction_type,
       (DATE '2019-01-01' + to_months((step - 1)::INT))::DATE AS month_start,
       (step - 1) // 24 + 1 AS sim_day, count(*) AS transaction_count, sum(amount) AS total_amount,
       row_number() OVER (ORDER BY step, type) AS row_no
FROM loadable GROUP BY step, type
