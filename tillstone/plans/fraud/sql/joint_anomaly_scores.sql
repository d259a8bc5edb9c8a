WITH scaled AS (
    SELECT source_id, type, oldbalance_org - newbalance_orig AS d,
           sign(amount) * ln(1 + abs(amount)) AS x, sign(d) * ln(1 + abs(d)) AS y,
           sign(newbalance_orig) * ln(1 + abs(newbalance_orig)) AS z
    FROM payments WHERE type IS NOT NULL AND amount IS NOT NULL AND d IS NOT NULL
), cholesky AS (
    SELECT type, avg(x) AS mx, avg(y) AS my, avg(z) AS mz,
           sqrt(var_pop(x) + 0.01) AS xx, covar_pop(y, x) / xx AS yx, covar_pop(z, x) / xx AS zx,
           sqrt(var_pop(y) + 0.01 - yx * yx) AS yy, (covar_pop(z, y) - zx * yx) / yy AS zy,
           sqrt(var_pop(z) + 0.01 - zx * zx - zy * zy) AS zz
    FROM scaled GROUP BY type
), whitened AS (
    SELECT source_id, type, (x - mx) / xx AS u, (y - my - yx * u) / yy AS v,
           (z - mz - zx * u - zy * v) / zz AS w, u * u + v * v + w * w AS score
    FROM scaled JOIN cholesky USING (type)
)
SELECT source_id, type AS transaction_type, if(score < 1e-9, 0, score) AS anomaly_score,
       score > 16.27 AS is_anomaly
FROM whitened
