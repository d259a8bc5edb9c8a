WITH loadable AS (
    SELECT *, (step - 1) // 24 + 1 AS sim_day
    FROM payments
    WHERE COLUMNS('step|type|amount|name_') IS NOT NULL
),
sides AS (
    SELECT name_orig AS account_name, sim_day, step, source_id, 0 AS role,
           amount AS sent, 0 AS received, newbalance_orig AS balance
    FROM loadable
    UNION ALL
    SELECT name_dest, sim_day, step, source_id, 1, 0, amount,
           if(oldbalance_dest = 0 AND newbalance_dest = 0, NULL, newbalance_dest)
    FROM loadable
),
days AS (
    SELECT account_name,
           unnest(generate_series(min(sim_day), (SELECT max(sim_day) FROM loadable))) AS day
    FROM sides
    GROUP BY account_name
)
SELECT account_name,
       day AS sim_day,
       sum(if(sides.sim_day = day, sent, 0)) AS sent_amount,
       sum(if(sides.sim_day = day, received, 0)) AS received_amount,
       arg_max(balance, (step, source_id, role)) AS closing_balance,
       max(sides.sim_day) FILTER (balance IS NOT NULL) AS balance_day
FROM days
JOIN sides USING (account_name)
WHERE sides.sim_day <= day
GROUP BY account_name, day
