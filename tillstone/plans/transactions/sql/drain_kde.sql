WITH loadable AS (
    SELECT * FROM payments
    WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL
), drains AS (
    SELECT oldbalance_org - newbalance_orig AS d, amount, is_fraud
    FROM loadable WHERE d IS NOT NULL
), fit AS (
    SELECT min(d) AS a, max(d) AS b, stddev_samp(d) * pow(count(*), -0.2) AS h,
           unnest(range(200))::INT AS point_no
    FROM drains HAVING a < b
), curve AS (
    SELECT point_no, x, sum(exp(-pow((x - d) / h, 2) / 2) / h / sqrt(2 * pi()) * (b - a) / 50) AS y
    FROM (SELECT *, a + point_no * (b - a) / 199 AS x FROM fit), drains
    GROUP BY ALL
)
SELECT point_no, x, if(y < 1e-9, 0, y) AS scaled_density FROM curve
