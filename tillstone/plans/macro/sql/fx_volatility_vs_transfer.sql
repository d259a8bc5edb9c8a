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
), pairs AS (
    SELECT unnest(['level', 'volatility']) AS predictor,
           unnest([avg(x), stddev_samp(x)]) AS x, total AS y
    FROM monthly JOIN observations USING (month_start)
    WHERE type = 'TRANSFER' AND series_id = 'DEXUSEU' GROUP BY month_start, total
), fits AS (
    SELECT predictor, count(x) AS n, n >= 3 AND min(x) < max(x) AND min(y) < max(y) AS defined,
           CASE WHEN defined THEN corr(y, x) END AS pearson,
           CASE WHEN defined THEN regr_slope(y, x) END AS ols_slope,
           CASE WHEN defined THEN regr_intercept(y, x) END AS ols_intercept
    FROM (VALUES ('level'), ('volatility')) AS wanted (predictor)
    LEFT JOIN (FROM pairs WHERE x IS NOT NULL) USING (predictor) GROUP BY predictor
)
SELECT * EXCLUDE (defined),
       -- Student's t for whole degrees of freedom is a finite series in 1 - r².
       1 - if(n % 2 = 1, 2 * asin(abs(pearson)) / pi(), 0) - abs(pearson) * coalesce(list_sum(
           [exp(lgamma((j + 1) / 2) - lgamma(j / 2 + 1)) / sqrt(pi()) * pow(1 - pearson ^ 2, j / 2)
            FOR j IN range(n % 2, n - 3, 2)]), 0) AS ols_pvalue
FROM fits
