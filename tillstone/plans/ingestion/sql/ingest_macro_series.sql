WITH downloads AS (
    SELECT *, regexp_extract_all(content, '[^\r\n]+') AS lines,
           coalesce(http_status = 200 AND len(lines) > 0, false) AS good
    FROM macro_files
)
SELECT series_id,
       max(file_id) FILTER (good) AS file_id,
       arg_max(lines[1], file_id) FILTER (good) AS header,
       arg_max(len(lines) - 1, file_id) FILTER (good) AS row_count,
       count(*) FILTER (NOT good) AS failed_downloads
FROM (VALUES ('UNRATE'), ('CPIAUCSL'), ('DEXUSEU')) AS series (series_id)
LEFT JOIN downloads USING (series_id)
GROUP BY series_id
