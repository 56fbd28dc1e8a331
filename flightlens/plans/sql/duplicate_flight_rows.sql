SELECT *, count(*) AS copies FROM flight_records GROUP BY ALL HAVING count(*) > 1
