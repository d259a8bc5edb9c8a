WITH loadable AS (
    SELECT * FROM payments
    WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL
), logs AS (
    SELECT type AS transaction_type, ln(1 + amount) AS v
    FROM loadable WHERE type IN ('TRANSFER', 'CASH_OUT') AND amount > -1
), fits AS (
    SELECT transaction_type, avg(v) AS mu, stddev_pop(v) AS sigma, min(v) AS lo, max(v) AS hi,
           unnest(range(400))::INT AS point_no
    FROM logs GROUP BY transaction_type
), curve AS (
    SELECT *, lo + point_no * (hi - lo) / 399 AS x,
           exp(-pow((x - mu) / sigma, 2) / 2) / sigma / sqrt(2 * pi()) AS y
    FROM fits
)
SELECT transaction_type, point_no, x, if(lo = hi OR y < 1e-300, 0, y) AS density FROM curve
