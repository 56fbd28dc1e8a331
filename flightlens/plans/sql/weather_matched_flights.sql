-- uses: matched_flights
SELECT * EXCLUDE (dep_hour, arr_hour, DepartureTemperature, DepartureDewPoint, DepartureHumidity,
       DeparturePrecipitation, DepartureWindSpeed, DeparturePressure, DepartureWeatherCondition,
       DepartureExtremeWeather, ArrivalTemperature, ArrivalDewPoint, ArrivalHumidity, ArrivalPrecipitation,
       ArrivalWindSpeed, ArrivalPressure, ArrivalWeatherCondition, ArrivalExtremeWeather)
FROM matched_flights
