SELECT feed_period, IATA_code, time, count(*) AS copies,
       count(DISTINCT (temp, dwpt, rhum, prcp, snow, wdir, wspd, wpgt, pres, tsun, coco)) = 1 AS identical
FROM airport_weather GROUP BY feed_period, IATA_code, time HAVING count(*) > 1
