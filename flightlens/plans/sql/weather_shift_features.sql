-- uses: month_weather
SELECT feed_period, Airport, "Timestamp",
       lag(Temperature, 1, 17.2) OVER w AS TemperatureLag1,
       lead(Temperature, 1, 17.2) OVER w AS TemperatureLead1,
       lag(Temperature, 2, 17.2) OVER w AS TemperatureLag2,
       lead(Temperature, 2, 17.2) OVER w AS TemperatureLead2,
       lag(DewPoint, 1, 8.0) OVER w AS DewPointLag1,
       lead(DewPoint, 1, 8.0) OVER w AS DewPointLead1,
       lag(DewPoint, 2, 8.0) OVER w AS DewPointLag2,
       lead(DewPoint, 2, 8.0) OVER w AS DewPointLead2,
       lag(Humidity, 1, 60.9) OVER w AS HumidityLag1,
       lead(Humidity, 1, 60.9) OVER w AS HumidityLead1,
       lag(Humidity, 2, 60.9) OVER w AS HumidityLag2,
       lead(Humidity, 2, 60.9) OVER w AS HumidityLead2,
       lag(Precipitation, 1, 0.1) OVER w AS PrecipitationLag1,
       lead(Precipitation, 1, 0.1) OVER w AS PrecipitationLead1,
       lag(Precipitation, 2, 0.1) OVER w AS PrecipitationLag2,
       lead(Precipitation, 2, 0.1) OVER w AS PrecipitationLead2,
       lag(WindSpeed, 1, 13.8) OVER w AS WindSpeedLag1,
       lead(WindSpeed, 1, 13.8) OVER w AS WindSpeedLead1,
       lag(WindSpeed, 2, 13.8) OVER w AS WindSpeedLag2,
       lead(WindSpeed, 2, 13.8) OVER w AS WindSpeedLead2,
       lag(Pressure, 1, 1014.1) OVER w AS PressureLag1,
       lead(Pressure, 1, 1014.1) OVER w AS PressureLead1,
       lag(Pressure, 2, 1014.1) OVER w AS PressureLag2,
       lead(Pressure, 2, 1014.1) OVER w AS PressureLead2
FROM month_weather
WINDOW w AS (PARTITION BY feed_period, Airport ORDER BY "Timestamp")
