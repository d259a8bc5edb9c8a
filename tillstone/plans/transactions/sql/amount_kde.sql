WITH loadable AS (
    SELECT * FROM payments
    WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL
), logs AS (
    SELECT type AS transaction_type, ln(1 + amount) AS v
    FROM loadable WHERE type IN ('TRANSFER', 'CASH_OUT') AND amount > -1
), fits AS (
    SELECT transaction_type, stddev_samp(v) * pow(count(*), -0.2) AS h,
           min(v) - 3 * h AS lo, max(v) + 3 * h AS hi, unnest(range(200))::INT AS point_no
    FROM logs GROUP BY transaction_type HAVING min(v) < max(v)
), curve AS (
    SELECT transaction_type, point_no, x, avg(exp(-pow((x - v) / h, 2) / 2) / h / sqrt(2 * pi())) AS y
    FROM (SELECT *, lo + point_no * (hi - lo) / 199 AS x FROM fits) JOIN logs USING (transaction_type)
    GROUP BY ALL
)
SELECT transaction_type, point_no, x, if(y < 1e-12, 0, y) AS density FROM curve
