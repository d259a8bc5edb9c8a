WITH loadable AS (
    SELECT * FROM payments
    WHERE step IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
      AND name_orig IS NOT NULL AND name_dest IS NOT NULL
)
SELECT source_id,
       count(*) OVER sender AS sender_count, coalesce(sum(amount) OVER sender, 0) AS sender_amount,
       count(*) OVER receiver AS receiver_count,
       coalesce(sum(amount) OVER receiver, 0) AS receiver_amount
FROM loadable
WINDOW sender AS (PARTITION BY name_orig ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING),
       receiver AS (PARTITION BY name_dest ORDER BY step RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
