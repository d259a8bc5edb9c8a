WITH files AS (
    SELECT file_id, regexp_extract_all(content, '[^\r\n]+') AS lines,
           string_split(lower(regexp_replace(lines[1], '([a-z])([A-Z])', '\1_\2', 'g')), ',') AS names
    FROM payment_files
), records AS (
    SELECT file_id, names,
           [CASE WHEN value NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None') THEN value END
            FOR value IN [if(field ^@ '"', replace(field[2:-2], '""', '"'), field)
                          FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
           ] AS fields
    FROM (SELECT file_id, names, unnest(lines[2:]) AS record FROM files)
), arranged AS (
    SELECT file_id,
           ['step', 'is_fraud', 'is_flagged_fraud', 'amount', 'oldbalance_org', 'newbalance_orig',
            'oldbalance_dest', 'newbalance_dest', 'type', 'name_orig', 'name_dest'] AS wanted,
           [fields[list_position(names, name)] FOR name IN wanted] AS v
    FROM records
    WHERE len(names) = 11 AND len(fields) = 11 AND list_has_all(names, wanted)
), staged AS MATERIALIZED (
    SELECT file_id, v[1]::BIGINT AS step, v[9] AS type, v[4]::DOUBLE AS amount,
           v[10] AS name_orig, v[5]::DOUBLE AS oldbalance_org, v[6]::DOUBLE AS newbalance_orig,
           v[11] AS name_dest, v[7]::DOUBLE AS oldbalance_dest, v[8]::DOUBLE AS newbalance_dest,
           v[2]::BIGINT AS is_fraud, v[3]::BIGINT AS is_flagged_fraud
    FROM arranged
    WHERE len([t FOR t IN v[1:3] IF NOT regexp_full_match(t, '[+-]?\d+')]) = 0
      AND len([t FOR t IN v[4:8] IF NOT regexp_full_match(t, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')]) = 0
)
SELECT type AS transaction_type, count(*) AS total_count,
       count(*) FILTER (is_fraud = 1) AS fraud_count, fraud_count / total_count AS fraud_rate,
       sum(amount) AS total_amount, count(DISTINCT name_orig) AS senders
FROM staged
WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
  AND name_orig IS NOT NULL AND name_dest IS NOT NULL
GROUP BY type
