WITH files AS (
    SELECT file_id, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS texts,
           string_split(lower(texts[1]), ',') AS names
    FROM complaint_files
), records AS (
    SELECT file_id, names,
           [CASE WHEN value NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None') THEN value END
            FOR value IN [if(field ^@ '"', replace(field[2:-2], '""', '"'), field)
                          FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
           ] AS fields
    FROM (SELECT file_id, names, unnest(texts[2:]) AS record FROM files)
    WHERE len(fields) = len(names)
)
SELECT file_id,
       fields[list_position(names, 'complaint id')] AS complaint_id,
       fields[list_position(names, 'date received')] AS date_received,
       fields[list_position(names, 'product')] AS product,
       fields[list_position(names, 'issue')] AS issue,
       fields[list_position(names, 'company')] AS company,
       fields[list_position(names, 'narrative')] AS narrative
FROM records
WHERE list_unique(names) = len(names)
  AND regexp_matches(lower(product), 'credit card|checking or savings')
