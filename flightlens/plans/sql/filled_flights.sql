-- uses: matched_flights
-- Weather-matched flights with each end's missing weather taken from the lowest-coded peer airport
-- of the same period, state and hour, else from the defaults.
SELECT m.* EXCLUDE (DepartureTemperature, DepartureDewPoint, DepartureHumidity, DeparturePrecipitation, DepartureWindSpeed, DeparturePressure, DepartureWeatherCondition, DepartureExtremeWeather, ArrivalTemperature, ArrivalDewPoint, ArrivalHumidity, ArrivalPrecipitation, ArrivalWindSpeed, ArrivalPressure, ArrivalWeatherCondition, ArrivalExtremeWeather),
       coalesce(m.DepartureTemperature, pd.peer_Temperature, 15.2) AS DepartureTemperature,
       coalesce(m.DepartureDewPoint, pd.peer_DewPoint, 8.0) AS DepartureDewPoint,
       coalesce(m.DepartureHumidity, pd.peer_Humidity, 67.2) AS DepartureHumidity,
       coalesce(m.DeparturePrecipitation, pd.peer_Precipitation, 0.2) AS DeparturePrecipitation,
       coalesce(m.DepartureWindSpeed, pd.peer_WindSpeed, 12.8) AS DepartureWindSpeed,
       coalesce(m.DeparturePressure, pd.peer_Pressure, 1014.8) AS DeparturePressure,
       coalesce(m.DepartureWeatherCondition, pd.peer_WeatherCondition, 'Clear') AS DepartureWeatherCondition,
       coalesce(m.DepartureExtremeWeather, pd.peer_ExtremeWeather, false) AS DepartureExtremeWeather,
       coalesce(m.ArrivalTemperature, pa.peer_Temperature, 15.2) AS ArrivalTemperature,
       coalesce(m.ArrivalDewPoint, pa.peer_DewPoint, 8.0) AS ArrivalDewPoint,
       coalesce(m.ArrivalHumidity, pa.peer_Humidity, 67.2) AS ArrivalHumidity,
       coalesce(m.ArrivalPrecipitation, pa.peer_Precipitation, 0.2) AS ArrivalPrecipitation,
       coalesce(m.ArrivalWindSpeed, pa.peer_WindSpeed, 12.8) AS ArrivalWindSpeed,
       coalesce(m.ArrivalPressure, pa.peer_Pressure, 1014.8) AS ArrivalPressure,
       coalesce(m.ArrivalWeatherCondition, pa.peer_WeatherCondition, 'Clear') AS ArrivalWeatherCondition,
       coalesce(m.ArrivalExtremeWeather, pa.peer_ExtremeWeather, false) AS ArrivalExtremeWeather
FROM matched_flights m
LEFT JOIN (SELECT file_period, OriginState AS st, dep_hour AS hr,
       arg_min(DepartureTemperature, OriginAirport) FILTER (WHERE DepartureTemperature IS NOT NULL) AS peer_Temperature,
       arg_min(DepartureDewPoint, OriginAirport) FILTER (WHERE DepartureDewPoint IS NOT NULL) AS peer_DewPoint,
       arg_min(DepartureHumidity, OriginAirport) FILTER (WHERE DepartureHumidity IS NOT NULL) AS peer_Humidity,
       arg_min(DeparturePrecipitation, OriginAirport) FILTER (WHERE DeparturePrecipitation IS NOT NULL) AS peer_Precipitation,
       arg_min(DepartureWindSpeed, OriginAirport) FILTER (WHERE DepartureWindSpeed IS NOT NULL) AS peer_WindSpeed,
       arg_min(DeparturePressure, OriginAirport) FILTER (WHERE DeparturePressure IS NOT NULL) AS peer_Pressure,
       arg_min(DepartureWeatherCondition, OriginAirport) FILTER (WHERE DepartureWeatherCondition IS NOT NULL) AS peer_WeatherCondition,
       arg_min(DepartureExtremeWeather, OriginAirport) FILTER (WHERE DepartureExtremeWeather IS NOT NULL) AS peer_ExtremeWeather
FROM matched_flights GROUP BY file_period, OriginState, dep_hour) pd
  ON pd.file_period = m.file_period AND pd.st = m.OriginState AND pd.hr = m.dep_hour
LEFT JOIN (SELECT file_period, DestinationState AS st, arr_hour AS hr,
       arg_min(ArrivalTemperature, DestinationAirport) FILTER (WHERE ArrivalTemperature IS NOT NULL) AS peer_Temperature,
       arg_min(ArrivalDewPoint, DestinationAirport) FILTER (WHERE ArrivalDewPoint IS NOT NULL) AS peer_DewPoint,
       arg_min(ArrivalHumidity, DestinationAirport) FILTER (WHERE ArrivalHumidity IS NOT NULL) AS peer_Humidity,
       arg_min(ArrivalPrecipitation, DestinationAirport) FILTER (WHERE ArrivalPrecipitation IS NOT NULL) AS peer_Precipitation,
       arg_min(ArrivalWindSpeed, DestinationAirport) FILTER (WHERE ArrivalWindSpeed IS NOT NULL) AS peer_WindSpeed,
       arg_min(ArrivalPressure, DestinationAirport) FILTER (WHERE ArrivalPressure IS NOT NULL) AS peer_Pressure,
       arg_min(ArrivalWeatherCondition, DestinationAirport) FILTER (WHERE ArrivalWeatherCondition IS NOT NULL) AS peer_WeatherCondition,
       arg_min(ArrivalExtremeWeather, DestinationAirport) FILTER (WHERE ArrivalExtremeWeather IS NOT NULL) AS peer_ExtremeWeather
FROM matched_flights GROUP BY file_period, DestinationState, arr_hour) pa
  ON pa.file_period = m.file_period AND pa.st = m.DestinationState AND pa.hr = m.arr_hour
