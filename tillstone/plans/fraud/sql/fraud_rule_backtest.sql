WITH labelled AS (
    SELECT *, oldbalance_org - newbalance_orig AS d FROM payments WHERE is_fraud IS NOT NULL
), large AS (
    SELECT list(abs(d) ORDER BY abs(d))[95 * (count(*) - 1) // 100 + 1] AS threshold
    FROM labelled WHERE d IS NOT NULL
), tested AS (
    SELECT is_fraud = 1 AS fraud,
           [coalesce(fires, false) FOR fires IN [
               is_flagged_fraud = 1, newbalance_orig = 0, newbalance_dest = 0,
               abs(d - amount) > 1, abs(d) > threshold]] AS five,
           list_append(five, list_sum(five::INT[]) >= 2) AS fired
    FROM labelled, large
), rules (rule_no, rule_name) AS (
    VALUES (1, 'source_flag'), (2, 'sender_emptied'), (3, 'receiver_zero'),
           (4, 'unexplained_drain'), (5, 'large_drain'), (6, 'two_or_more')
)
SELECT rule_name,
       count(*) FILTER (fired[rule_no] AND fraud) AS true_positives,
       count(*) FILTER (fired[rule_no] AND NOT fraud) AS false_positives,
       count(*) FILTER (NOT fired[rule_no] AND fraud) AS false_negatives,
       count(*) FILTER (NOT fired[rule_no] AND NOT fraud) AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
       true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM rules LEFT JOIN tested ON true GROUP BY rule_name
