SELECT t.source_id AS transfer_id, c.source_id AS cashout_id, t.name_dest AS account_name,
       t.amount, c.step - t.step AS delay_steps
FROM payments AS t JOIN payments AS c ON c.name_orig = t.name_dest AND c.amount = t.amount
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT' AND t.amount > 0
  AND c.step - t.step BETWEEN 0 AND 24
