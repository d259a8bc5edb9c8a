WITH loadable AS (
    SELECT * FROM payments
    WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL
), drains AS (
    SELECT oldbalance_org - newbalance_orig AS d, amount, is_fraud
    FROM loadable WHERE d IS NOT NULL
), sorted AS (
    SELECT list(abs(d) ORDER BY abs(d)) AS ds, count(*) AS n FROM drains
), thresholds AS (
    SELECT 'p' || p AS threshold_label, p * (n - 1) AS hundredths,
           ds[hundredths // 100 + 1] AS below, ds[(hundredths + 99) // 100 + 1] AS above,
           below + (above - below) * (hundredths % 100 / 100) AS threshold_value
    FROM sorted, unnest([75, 90, 95, 99]) AS wanted (p)
)
SELECT threshold_label, threshold_value, count(d) AS tail_rows,
       count(*) FILTER (is_fraud = 1) / nullif(tail_rows, 0) AS p_fraud_given_threshold
FROM thresholds LEFT JOIN drains ON abs(d) > below
GROUP BY threshold_label, threshold_value
