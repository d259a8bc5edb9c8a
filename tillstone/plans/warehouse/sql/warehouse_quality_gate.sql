WITH checks (check_no, check_name, violations) AS (
    SELECT 1, 'duplicate_ids', count(*)
    FROM (SELECT 1 FROM stored_facts GROUP BY transaction_id HAVING count(*) > 1)
    UNION ALL
    SELECT 2, 'null_labels', count(*) FROM stored_facts WHERE is_fraud IS NULL
    UNION ALL
    SELECT 3, 'orphan_type', count(*)
    FROM stored_facts ANTI JOIN stored_types USING (transaction_type_id)
    UNION ALL
    SELECT 4, 'orphan_step', count(*) FROM stored_facts ANTI JOIN stored_steps USING (step)
    UNION ALL
    SELECT 5, 'orphan_sender', count(*)
    FROM stored_facts ANTI JOIN stored_accounts ON account_id = sender_account_id
    UNION ALL
    SELECT 6, 'orphan_receiver', count(*)
    FROM stored_facts ANTI JOIN stored_accounts ON account_id = receiver_account_id
    UNION ALL
    SELECT 7, 'negative_amounts', count(*) FROM stored_facts WHERE amount < 0
)
SELECT *, violations = 0 AS passed,
       check_no IS NOT DISTINCT FROM (SELECT min(check_no) FROM checks WHERE violations > 0)
           AS first_failure
FROM checks
