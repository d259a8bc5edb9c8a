WITH loadable AS (
    SELECT * FROM payments
    WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL
), monthly AS (
    SELECT (DATE '2019-01-01' + to_months((step - 1)::INT))::DATE AS month_start, type,
           count(*) AS volume, sum(amount) AS total
    FROM loadable GROUP BY ALL
), parsed AS (
    SELECT series_id,
           CASE WHEN regexp_full_match(observation_date, '\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}')
                THEN try_strptime(observation_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS day,
           CASE WHEN regexp_full_match(observed_value, '[+-]?\d+(\.\d+)?')
                THEN observed_value::DOUBLE END AS x
    FROM macro_observations
), observations AS (
    SELECT *, date_trunc('month', day)::DATE AS month_start
    FROM parsed WHERE day IS NOT NULL AND x IS NOT NULL
)
SELECT month_start, day AS quote_date, x AS usd_eur, total AS transfer_amount
FROM monthly JOIN observations USING (month_start)
WHERE type = 'TRANSFER' AND series_id = 'DEXUSEU'
