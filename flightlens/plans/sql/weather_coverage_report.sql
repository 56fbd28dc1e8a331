-- uses: matched_weather
SELECT file_period, count(*) AS staged, count(*) FILTER (WHERE HasDepartureWeather) AS dep_matched,
       count(*) FILTER (WHERE HasArrivalWeather) AS arr_matched,
       count(*) FILTER (WHERE HasDepartureWeather AND HasArrivalWeather) AS "both",
       count(*) FILTER (WHERE NOT HasDepartureWeather AND NOT HasArrivalWeather) AS dropped
FROM matched_weather GROUP BY file_period
