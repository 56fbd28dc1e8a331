-- uses: weather_codes
-- Staged weather: repeats merged by largest value, forward fill per airport and feed, defaults, decode.
SELECT feed_period, Airport, "Timestamp", Temperature, DewPoint, Humidity, Precipitation, WindSpeed,
       Pressure, WeatherCode, c.condition AS WeatherCondition, c.extreme AS ExtremeWeather
FROM (
    SELECT feed_period, IATA_code AS Airport, time AS "Timestamp",
      coalesce(last_value(temp IGNORE NULLS) OVER w, 15.2) AS Temperature,
      coalesce(last_value(dwpt IGNORE NULLS) OVER w, 8.0) AS DewPoint,
      coalesce(last_value(rhum IGNORE NULLS) OVER w, 67.2) AS Humidity,
      coalesce(last_value(prcp IGNORE NULLS) OVER w, 0.2) AS Precipitation,
      coalesce(last_value(wspd IGNORE NULLS) OVER w, 12.8) AS WindSpeed,
      coalesce(last_value(pres IGNORE NULLS) OVER w, 1014.8) AS Pressure,
      coalesce(last_value(coco IGNORE NULLS) OVER w, 1.0) AS WeatherCode
    FROM (SELECT feed_period, IATA_code, time, max(temp) temp, max(dwpt) dwpt, max(rhum) rhum,
                 max(prcp) prcp, max(wspd) wspd, max(pres) pres, max(coco) coco
          FROM airport_weather GROUP BY feed_period, IATA_code, time) m
    WINDOW w AS (PARTITION BY feed_period, IATA_code ORDER BY time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) s LEFT JOIN weather_codes c ON c.code = s.WeatherCode
