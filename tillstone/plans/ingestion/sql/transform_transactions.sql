SELECT *, oldbalance_org - newbalance_orig - amount AS balance_drain,
       CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount
FROM payments
