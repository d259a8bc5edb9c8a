WITH changes AS (
    SELECT * FROM payment_corrections
    QUALIFY row_number() OVER (PARTITION BY source_id ORDER BY change_id DESC) = 1
), counts AS (
    SELECT source_id, count(*) AS deliveries, count(DISTINCT change_id) AS change_count
    FROM payment_corrections GROUP BY source_id
)
SELECT counts.*, change_id AS last_change_id, voided IS TRUE AS is_voided, amount,
       is_fraud = 1 AS is_fraud
FROM counts JOIN changes USING (source_id)
