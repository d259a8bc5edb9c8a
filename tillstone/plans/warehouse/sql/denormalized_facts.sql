WITH accounts AS (
    SELECT account_id, min(account_name) AS name, min(account_type_id) AS type_id
    FROM stored_accounts GROUP BY account_id
)
SELECT transaction_id, (step - 1) // 24 + 1 AS sim_day, transaction_type_name AS transaction_type,
       sender.name AS sender_name, receiver.name AS receiver_name,
       CASE receiver.type_id WHEN 1 THEN 'Customer' WHEN 2 THEN 'Merchant' END AS receiver_type,
       amount, is_fraud,
       new_balance_sender AS new_balance_orig, new_balance_receiver AS new_balance_dest
FROM stored_facts
JOIN stored_steps USING (step)
LEFT JOIN stored_types USING (transaction_type_id)
LEFT JOIN accounts AS sender ON sender.account_id = sender_account_id
LEFT JOIN accounts AS receiver ON receiver.account_id = receiver_account_id
