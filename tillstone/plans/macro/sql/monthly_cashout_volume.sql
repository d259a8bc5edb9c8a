WITH loadable AS (
    SELECT * FROM payments
    WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL
), monthly AS (
    SELECT (DATE '2019-01-01' + to_months((step - 1)::INT))::DATE AS month_start, type,
           count(*) AS volume, sum(amount) AS total
    FROM loadable GROUP BY ALL
)
SELECT month_start, volume AS cash_out_volume FROM monthly WHERE type = 'CASH_OUT'
