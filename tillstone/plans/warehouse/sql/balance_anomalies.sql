WITH loadable AS (
    SELECT * FROM payments
    WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL
)
SELECT source_id, amount, oldbalance_org - newbalance_orig AS balance_drain, false AS is_fraud
FROM loadable WHERE loadable.is_fraud = 0 AND abs(balance_drain) > 0.01
