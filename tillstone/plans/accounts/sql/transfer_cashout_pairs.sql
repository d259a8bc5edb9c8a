SELECT t.source_id AS transfer_id, c.source_id AS cashout_id, t.name_dest AS account_name,
       c.step - t.step AS delay_steps, t.amount AS transfer_amount, c.amount AS cashout_amount,
       coalesce(t.is_fraud = 1 OR c.is_fraud = 1, false) AS either_fraud
FROM payments AS t JOIN payments AS c ON c.name_orig = t.name_dest
WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT' AND t.amount > 0 AND c.amount > 0
  AND c.step - t.step BETWEEN 0 AND 24 AND c.amount BETWEEN t.amount / 2 AND t.amount
QUALIFY row_number() OVER (PARTITION BY t.source_id ORDER BY c.step, c.source_id) = 1
