WITH changes AS (
    SELECT * FROM payment_corrections
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_change_id FROM payments ANTI JOIN changes USING (source_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, sent_at, voided), change_id AS last_change_id
FROM changes WHERE voided IS NOT TRUE
