SELECT transaction_id, count(*) AS copies, count(DISTINCT stored_facts) AS versions
FROM stored_facts GROUP BY transaction_id HAVING count(*) > 1
