WITH accounts AS (
    SELECT account_name FROM stored_accounts
)
SELECT (step - 1) // 24 + 1 AS sim_day, count(*) AS row_count,
       count(*) FILTER (is_fraud IS NULL) AS null_labels,
       count(*) FILTER (amount < 0) AS negative_amounts,
       count(*) FILTER ((type IN (SELECT transaction_type_name FROM stored_types)) IS NOT TRUE)
           AS unknown_types,
       count(*) FILTER ((name_orig IN (FROM accounts)) IS NOT TRUE) AS unknown_senders,
       count(*) FILTER ((name_dest IN (FROM accounts)) IS NOT TRUE) AS unknown_receivers
FROM payments GROUP BY sim_day
