WITH names AS (
    SELECT account_id, min(account_name) AS name FROM stored_accounts GROUP BY account_id
),
accounts AS (
    SELECT account_id, if(name IS NULL, account_id, min(account_id) OVER (PARTITION BY name)) AS merged
    FROM names
),
facts AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS versions
    FROM (SELECT *, count(*) AS copies FROM stored_facts GROUP BY ALL)
),
judged AS (
    SELECT facts.*, sender.merged AS sender, receiver.merged AS receiver,
           CASE WHEN versions > 1 THEN 'conflicting_id'
                WHEN is_fraud IS NULL THEN 'null_label'
                WHEN stored_types.transaction_type_id IS NULL THEN 'orphan_type'
                WHEN step IS NULL THEN 'missing_step'
                WHEN sender.merged IS NULL THEN 'orphan_sender'
                WHEN receiver.merged IS NULL THEN 'orphan_receiver'
                WHEN amount IS NULL OR amount < 0 THEN 'bad_amount'
                ELSE 'kept' END AS outcome
    FROM facts
    LEFT JOIN stored_types ON stored_types.transaction_type_id = facts.transaction_type_id
    LEFT JOIN accounts AS sender ON sender.account_id = sender_account_id
    LEFT JOIN accounts AS receiver ON receiver.account_id = receiver_account_id
)
SELECT transaction_id, transaction_type_id, step,
       if(outcome = 'kept', sender, sender_account_id) AS sender_account_id,
       if(outcome = 'kept', receiver, receiver_account_id) AS receiver_account_id,
       amount, is_fraud, copies, outcome
FROM judged
