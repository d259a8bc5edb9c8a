WITH orphans (fk_column, missing_key, transaction_id) AS (
    SELECT 'transaction_type_id', transaction_type_id, transaction_id
    FROM stored_facts ANTI JOIN stored_types USING (transaction_type_id)
    UNION ALL
    SELECT 'step', step, transaction_id FROM stored_facts ANTI JOIN stored_steps USING (step)
    UNION ALL
    SELECT 'sender_account_id', sender_account_id, transaction_id
    FROM stored_facts ANTI JOIN stored_accounts ON account_id = sender_account_id
    UNION ALL
    SELECT 'receiver_account_id', receiver_account_id, transaction_id
    FROM stored_facts ANTI JOIN stored_accounts ON account_id = receiver_account_id
)
SELECT fk_column, missing_key, count(*) AS fact_rows, min(transaction_id) AS first_transaction_id
FROM orphans GROUP BY ALL
