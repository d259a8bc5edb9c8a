WITH loadable AS (
    SELECT * FROM payments
    WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL
), drains AS (
    SELECT oldbalance_org - newbalance_orig AS d, amount, is_fraud
    FROM loadable WHERE d IS NOT NULL
), span AS (
    SELECT if(min(d) = max(d), 0.5, 0) AS margin, min(d) - margin AS a, (max(d) + margin - a) / 50 AS w
    FROM drains HAVING count(*) > 0
), counts AS (
    SELECT least(floor((d - a) / w), 49)::INT AS bin_no, count(*) AS n FROM drains, span GROUP BY ALL
)
SELECT bin_no, a + bin_no * w AS lo, a + (bin_no + 1) * w AS hi, coalesce(n, 0) AS row_count
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM span) LEFT JOIN counts USING (bin_no)
