WITH parsed AS (
    SELECT series_id,
           CASE WHEN regexp_full_match(observation_date, '\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}')
                THEN try_strptime(observation_date, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS day,
           CASE WHEN regexp_full_match(observed_value, '[+-]?\d+(\.\d+)?')
                THEN observed_value::DOUBLE END AS x
    FROM macro_observations
), observations AS (
    SELECT *, date_trunc('month', day)::DATE AS month_start
    FROM parsed WHERE day IS NOT NULL AND x IS NOT NULL
), rates AS (
    SELECT day AS quote_date, avg(x) AS usd_eur
    FROM observations WHERE series_id = 'DEXUSEU' AND x > 0 GROUP BY ALL
), dated AS (
    SELECT *, DATE '2019-01-01' + ((step - 1) // 24)::INT AS payment_date FROM payments
), quoted AS (
    SELECT *, (SELECT max(quote_date) FROM rates WHERE quote_date <= payment_date) AS quote_date
    FROM dated
)
SELECT source_id, payment_date, quote_date, usd_eur, amount / usd_eur AS amount_eur
FROM quoted LEFT JOIN rates USING (quote_date)
