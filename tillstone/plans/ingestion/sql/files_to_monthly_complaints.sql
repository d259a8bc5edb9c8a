WITH files AS (
    SELECT file_id, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS texts,
           [replace(lower(trim(h)), ' ', '_') FOR h IN string_split(texts[1], ',')] AS names
    FROM complaint_files
), records AS (
    SELECT file_id, names,
           [CASE WHEN value NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'None') THEN value END
            FOR value IN [if(field ^@ '"', replace(field[2:-2], '""', '"'), field)
                          FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
           ] AS fields
    FROM (SELECT file_id, names, unnest(texts[2:]) AS record FROM files)
    WHERE len(fields) = len(names)
), resolved AS (
    SELECT [[a FOR a IN aliases IF list_contains(names, a)][1] FOR aliases IN [
               ['complaint_id', 'complaintid', 'id'], ['date_received', 'date'], ['product'],
               ['sub-product', 'sub_product'], ['issue'], ['company'], ['state'],
               ['company_response_to_consumer', 'company_response', 'resolution']]] AS winners,
           [fields[-list_position(list_reverse(names), name)] FOR name IN winners] AS v
    FROM records WHERE list_count(winners) = 8
), complaints AS (
    SELECT split_part(trim(v[1], ' '), '.', 1)::BIGINT AS complaint_id, v[3] AS product,
           CASE WHEN regexp_full_match(v[2], '\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}')
                THEN try_strptime(v[2], ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS received
    FROM resolved
    WHERE regexp_full_match(v[1], ' *\d{1,18}(\.0)? *')
      AND regexp_matches(lower(v[3]), 'credit card|checking or savings')
    QUALIFY row_number() OVER (
        PARTITION BY complaint_id ORDER BY received DESC NULLS LAST, product DESC) = 1
)
SELECT product, strftime(received, '%Y-%m') AS year_month, count(*) AS complaint_count
FROM complaints GROUP BY ALL
