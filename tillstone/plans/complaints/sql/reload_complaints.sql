WITH in_scope AS (
    SELECT export_row, split_part(trim(complaint_id, ' '), '.', 1)::BIGINT AS complaint_id,
           CASE WHEN regexp_full_match(date_received, '\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}')
                THEN try_strptime(date_received, ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS date_received,
           product, coalesce(sub_product, '') AS sub_product, coalesce(issue, '') AS issue,
           coalesce(company, '') AS company, coalesce(state, '') AS state,
           coalesce(company_response, '') AS resolution
    FROM complaint_exports AS e
    WHERE regexp_matches(lower(product), 'credit card|checking or savings')
      AND regexp_full_match(e.complaint_id, ' *\d{1,18}(\.0)? *')
), latest AS (
    SELECT * EXCLUDE (export_row) FROM in_scope
    QUALIFY export_row = max(export_row) OVER (PARTITION BY complaint_id)
)
SELECT * FROM latest
