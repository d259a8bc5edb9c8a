WITH audit (table_name, constraint_kind, column_name, violations) AS (
    SELECT 'stored_facts', 'primary_key', 'transaction_id', count(*)
    FROM (SELECT 1 FROM stored_facts GROUP BY transaction_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'stored_accounts', 'primary_key', 'account_id', count(*)
    FROM (SELECT 1 FROM stored_accounts GROUP BY account_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'stored_types', 'primary_key', 'transaction_type_id', count(*)
    FROM (SELECT 1 FROM stored_types GROUP BY transaction_type_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'stored_steps', 'primary_key', 'step', count(*)
    FROM (SELECT 1 FROM stored_steps GROUP BY step HAVING count(*) > 1)
    UNION ALL
    SELECT 'stored_complaints', 'primary_key', 'complaint_id', count(*)
    FROM (SELECT 1 FROM stored_complaints GROUP BY complaint_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'stored_facts', 'not_null', name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(
        ['step', 'sender_account_id', 'receiver_account_id', 'amount']
    )) FROM stored_facts) ON COLUMNS(*))
    UNION ALL
    SELECT 'stored_complaints', 'not_null', name, value
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(
        ['product', 'issue', 'company', 'resolution']
    )) FROM stored_complaints) ON COLUMNS(*))
    UNION ALL
    SELECT 'stored_facts', 'foreign_key', 'transaction_type_id', count(transaction_type_id)
    FROM stored_facts WHERE transaction_type_id NOT IN (SELECT transaction_type_id FROM stored_types)
    UNION ALL
    SELECT 'stored_facts', 'foreign_key', 'step', count(step)
    FROM stored_facts WHERE step NOT IN (SELECT step FROM stored_steps)
    UNION ALL
    SELECT 'stored_facts', 'foreign_key', 'sender_account_id', count(sender_account_id)
    FROM stored_facts WHERE sender_account_id NOT IN (SELECT account_id FROM stored_accounts)
    UNION ALL
    SELECT 'stored_facts', 'foreign_key', 'receiver_account_id', count(receiver_account_id)
    FROM stored_facts WHERE receiver_account_id NOT IN (SELECT account_id FROM stored_accounts)
    UNION ALL
    SELECT 'stored_accounts', 'foreign_key', 'account_type_id', count(*)
    FROM stored_accounts WHERE account_type_id NOT IN (1, 2)
)
SELECT * FROM audit
