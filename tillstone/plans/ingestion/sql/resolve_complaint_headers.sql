WITH targets (target_column, aliases) AS (
    VALUES ('complaint_id', ['complaint_id', 'complaintid', 'id']),
           ('date_received', ['date_received', 'date']),
           ('product', ['product']),
           ('sub_product', ['sub-product', 'sub_product']),
           ('issue', ['issue']),
           ('company', ['company']),
           ('state', ['state']),
           ('resolution', ['company_response_to_consumer', 'company_response', 'resolution'])
), files AS (
    SELECT file_id, string_split(regexp_extract(content, '^[^\r\n]*'), ',') AS headers,
           [replace(lower(regexp_replace(h, '^\s+|\s+$', '', 'g')), ' ', '_') FOR h IN headers] AS names
    FROM complaint_files WHERE content <> ''
), matched AS (
    SELECT file_id, target_column, headers,
           [alias FOR alias IN aliases IF list_contains(names, alias)][1] AS winner,
           (len(names) + 1 - list_position(list_reverse(names), winner))::INT AS header_position
    FROM files, targets
)
SELECT file_id, target_column, headers[header_position] AS source_header, header_position,
       count(header_position) OVER (PARTITION BY file_id) = 8 AS loadable
FROM matched
