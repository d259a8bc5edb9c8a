SELECT DISTINCT step, (step - 1) // 24 + 1 AS sim_day, (step - 1) // 168 + 1 AS sim_week,
       ((step - 1) % 24)::INT AS hour_of_day
FROM payments WHERE step IS NOT NULL
