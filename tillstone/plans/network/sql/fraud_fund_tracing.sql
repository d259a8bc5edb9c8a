WITH RECURSIVE transfers AS (
    SELECT * FROM payments
    WHERE type = 'TRANSFER' AND step IS NOT NULL AND name_orig IS NOT NULL AND name_dest IS NOT NULL
), trails (account_name, step, hops) USING KEY (account_name, step) AS (
    SELECT DISTINCT name_dest, step, 1 FROM transfers WHERE is_fraud = 1
    UNION ALL
    SELECT DISTINCT onward.name_dest, onward.step, trails.hops + 1
    FROM trails
    JOIN transfers AS onward ON onward.name_orig = trails.account_name AND onward.step >= trails.step
    ANTI JOIN recurring.trails AS known
        ON known.account_name = onward.name_dest AND known.step = onward.step
)
SELECT account_name, min(step) AS first_step, min(hops) AS min_hops FROM trails GROUP BY ALL
