WITH entries (source_id, step, side, account_name, opening_balance, closing) AS (
    SELECT source_id, step, 'sender', name_orig, oldbalance_org, newbalance_orig FROM payments
    UNION ALL
    SELECT source_id, step, 'receiver', name_dest, oldbalance_dest, newbalance_dest FROM payments
)
SELECT source_id, side, account_name, lag(source_id) OVER ledger AS previous_id,
       lag(closing) OVER ledger AS previous_closing, opening_balance
FROM entries WHERE COLUMNS(*) IS NOT NULL
WINDOW ledger AS (PARTITION BY account_name ORDER BY step, source_id, side DESC)
QUALIFY abs(opening_balance - previous_closing) > 0.01
