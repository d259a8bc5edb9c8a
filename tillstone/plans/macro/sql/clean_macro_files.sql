WITH series (series_id, aliases) AS (
    VALUES ('UNRATE', ['unemployment_rate', 'UNRATE', 'UNEMPLOY', 'UNEMPLOYMENT', 'unrate',
                       'UNEMPLOYMENT_RATE', 'Unemployment_rate']),
           ('CPIAUCSL', ['cpi', 'CPIAUCSL', 'CPI', 'cpi_aucsl', 'Cpi']),
           ('DEXUSEU', ['usd_eur', 'DEXUSEU', 'USD_EUR', 'EXUSEU', 'dexuseu', 'Usd_eur'])
), files AS (
    SELECT file_id, aliases, regexp_extract_all(content, '[^\r\n]+') AS lines,
           string_split(lines[1], ',') AS names
    FROM macro_files JOIN series USING (series_id) WHERE http_status = 200
), records AS (
    SELECT file_id, aliases[1] AS measure_name, unnest(lines[2:]) AS record,
           coalesce(list_position(names, 'DATE'), list_position(names, 'date'),
                    list_position(names, 'observation_date'), if(len(names) > 1, 1, NULL)) AS date_at,
           list_any_value([list_position(names, alias) FOR alias IN aliases]) AS value_at
    FROM files
), texts AS (
    SELECT *, string_split(record, ',')[date_at] AS day, string_split(record, ',')[value_at] AS x
    FROM records
)
SELECT file_id, measure_name,
       CASE WHEN regexp_full_match(day, '\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}')
            THEN try_strptime(day, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS observation_date,
       x::DOUBLE AS observed_value
FROM texts WHERE observation_date IS NOT NULL AND regexp_full_match(x, '[+-]?\d+(\.\d+)?')
