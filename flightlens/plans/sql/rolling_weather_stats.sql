-- uses: month_weather
SELECT feed_period, Airport, "Timestamp",
       avg(Temperature) OVER w AS TemperatureMean7,
       avg(DewPoint) OVER w AS DewPointMean7,
       avg(Humidity) OVER w AS HumidityMean7,
       avg(WindSpeed) OVER w AS WindSpeedMean7,
       avg(Pressure) OVER w AS PressureMean7,
       min(Temperature) OVER w AS TemperatureMin7,
       min(DewPoint) OVER w AS DewPointMin7,
       min(Humidity) OVER w AS HumidityMin7,
       min(Pressure) OVER w AS PressureMin7,
       max(Temperature) OVER w AS TemperatureMax7,
       max(DewPoint) OVER w AS DewPointMax7,
       max(Humidity) OVER w AS HumidityMax7,
       max(Precipitation) OVER w AS PrecipitationMax7,
       max(WindSpeed) OVER w AS WindSpeedMax7,
       sum(Precipitation) OVER w AS PrecipitationSum7
FROM month_weather
WINDOW w AS (PARTITION BY feed_period, Airport ORDER BY "Timestamp" ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
