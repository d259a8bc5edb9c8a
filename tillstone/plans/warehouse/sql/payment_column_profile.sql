WITH numbers AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT COLUMNS('step|amount|balance|fraud')::DOUBLE FROM payments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, value
), texts AS (
    SELECT column_name, length(text)::DOUBLE AS value, count(*) AS n
    FROM (SELECT type, name_orig, name_dest FROM payments)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, text
)
SELECT column_name,
       coalesce(max(n) FILTER (value IS NULL), 0) AS null_rows,
       count(value) AS distinct_values,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_rows,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT column_name FROM (DESCRIBE payments) WHERE column_name <> 'source_id')
LEFT JOIN (FROM numbers UNION ALL FROM texts) USING (column_name)
GROUP BY column_name
