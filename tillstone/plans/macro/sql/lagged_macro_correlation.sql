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
), levels AS (
    SELECT series_id, month_start, avg(x) AS x FROM observations GROUP BY ALL
), lagged AS (
    SELECT series_id, type, lag::INT AS lag_months, volume,
           (month_start - to_months(lag::INT))::DATE AS month_start
    FROM monthly, unnest(['UNRATE', 'CPIAUCSL', 'DEXUSEU']) AS s (series_id), range(13) AS l (lag)
)
SELECT series_id, type AS transaction_type, lag_months, count(x) AS n,
       CASE WHEN n >= 3 AND min(x) < max(x) AND count(DISTINCT volume) FILTER (x IS NOT NULL) > 1
            THEN if(abs(corr(volume, x)) < 1e-9, 0, corr(volume, x)) END AS pearson
FROM lagged LEFT JOIN levels USING (series_id, month_start) GROUP BY 1, 2, 3
