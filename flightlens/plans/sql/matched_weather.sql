-- uses: staged_flights, month_weather
-- Every staged flight with both ends' current weather (null when unmatched) and match flags.
SELECT f.*, date_trunc('hour', f.ScheduledDepartureTimestamp) AS dep_hour,
       date_trunc('hour', f.ScheduledArrivalTimestamp) AS arr_hour,
       d."Timestamp" IS NOT NULL AS HasDepartureWeather, a."Timestamp" IS NOT NULL AS HasArrivalWeather,
       d.Temperature AS DepartureTemperature, d.DewPoint AS DepartureDewPoint, d.Humidity AS DepartureHumidity,
       d.Precipitation AS DeparturePrecipitation, d.WindSpeed AS DepartureWindSpeed, d.Pressure AS DeparturePressure,
       d.WeatherCondition AS DepartureWeatherCondition, d.ExtremeWeather AS DepartureExtremeWeather,
       a.Temperature AS ArrivalTemperature, a.DewPoint AS ArrivalDewPoint, a.Humidity AS ArrivalHumidity,
       a.Precipitation AS ArrivalPrecipitation, a.WindSpeed AS ArrivalWindSpeed, a.Pressure AS ArrivalPressure,
       a.WeatherCondition AS ArrivalWeatherCondition, a.ExtremeWeather AS ArrivalExtremeWeather
FROM staged_flights f
LEFT JOIN month_weather d ON d.feed_period = f.file_period AND d.Airport = f.OriginAirport
     AND d."Timestamp" = date_trunc('hour', f.ScheduledDepartureTimestamp)
LEFT JOIN month_weather a ON a.feed_period = f.file_period AND a.Airport = f.DestinationAirport
     AND a."Timestamp" = date_trunc('hour', f.ScheduledArrivalTimestamp)
