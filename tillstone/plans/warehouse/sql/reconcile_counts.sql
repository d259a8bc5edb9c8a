WITH judged AS (
    SELECT type IS NULL OR name_orig IS NULL OR name_dest IS NULL AS no_key,
           step IS NULL OR amount IS NULL AS no_value
    FROM payments
)
SELECT count(*) AS source_rows,
       count(*) FILTER (NOT no_key AND NOT no_value) AS loaded_rows,
       count(*) FILTER (no_key) AS missing_key_rows,
       count(*) FILTER (NOT no_key AND no_value) AS missing_value_rows,
       source_rows = loaded_rows AS matches
FROM judged
