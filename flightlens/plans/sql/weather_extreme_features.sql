-- uses: month_weather
SELECT feed_period, Airport, "Timestamp",
       greatest(abs(lag(Temperature, 2, 17.2) OVER w - 10), abs(lag(Temperature, 1, 17.2) OVER w - 10),
                abs(Temperature - 10), abs(lead(Temperature, 1, 17.2) OVER w - 10),
                abs(lead(Temperature, 2, 17.2) OVER w - 10)) AS TemperatureMaxDeviation,
       greatest(lag(Precipitation, 2, 0.1) OVER w, lag(Precipitation, 1, 0.1) OVER w, Precipitation,
                lead(Precipitation, 1, 0.1) OVER w, lead(Precipitation, 2, 0.1) OVER w) AS PrecipitationMax,
       greatest(lag(WindSpeed, 2, 13.8) OVER w, lag(WindSpeed, 1, 13.8) OVER w, WindSpeed,
                lead(WindSpeed, 1, 13.8) OVER w, lead(WindSpeed, 2, 13.8) OVER w) AS WindSpeedMax
FROM month_weather
WINDOW w AS (PARTITION BY feed_period, Airport ORDER BY "Timestamp")
