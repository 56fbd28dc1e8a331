SELECT IATA_code, time, count(DISTINCT feed_period) AS feeds, count(*) AS "rows",
       count(DISTINCT (temp, dwpt, rhum, prcp, snow, wdir, wspd, wpgt, pres, tsun, coco)) = 1 AS consistent
FROM airport_weather GROUP BY IATA_code, time HAVING count(DISTINCT feed_period) > 1
