SELECT r_currency, arg_max(r_rate, r_proctime) AS r_rate, max(r_proctime) AS r_proctime
FROM rates WHERE r_proctime <= TIMESTAMPTZ '2024-03-05 12:00:00+00' GROUP BY ALL
