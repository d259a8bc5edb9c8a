WITH compared AS (
    SELECT *, nullif(min(source_id) OVER (
        PARTITION BY step, type, amount, name_orig, oldbalance_org, newbalance_orig, name_dest,
                     oldbalance_dest, newbalance_dest, is_fraud, is_flagged_fraud
    ), source_id) AS repeat_of
    FROM payments
)
SELECT source_id,
       concat_ws(',',
           CASE WHEN step IS NULL THEN 'missing_step' END,
           CASE WHEN type IS NULL THEN 'missing_type' END,
           CASE WHEN name_orig IS NULL OR name_dest IS NULL THEN 'missing_account' END,
           CASE WHEN amount IS NULL THEN 'missing_amount' END,
           CASE WHEN amount < 0 THEN 'negative_amount' END,
           CASE WHEN is_fraud IS NULL THEN 'missing_label' END,
           CASE WHEN repeat_of IS NOT NULL THEN 'repeat' END) AS reasons,
       repeat_of
FROM compared WHERE reasons <> ''
