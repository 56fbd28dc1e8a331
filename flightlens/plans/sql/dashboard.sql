-- uses: filled_flights
-- The 46-column reporting rows.
SELECT CAST(Year AS BIGINT) AS Year, CAST(Quarter AS BIGINT) AS Quarter, CAST(Month AS BIGINT) AS Month,
       CAST(DayOfMonth AS BIGINT) AS DayOfMonth,
       CAST(CASE WHEN DayOfWeek = 7 THEN 0 ELSE DayOfWeek END AS BIGINT) AS DayOfWeek,
       FlightDate, CAST(Holiday AS BIGINT) AS Holiday, AirlineName, OriginAirport, OriginCity, OriginState,
       DestinationAirport, DestinationCity, DestinationState,
       CAST(coalesce(hour(ScheduledDepartureTimestamp), 0) AS BIGINT) AS ScheduledDepartureHour,
       CAST(DepartureDelayed AS BIGINT) AS DepartureDelayed, DepartureDelayMinutes, TaxiInTime, TaxiOutTime,
       TaxiInTime + TaxiOutTime AS TotalTaxiTime, ScheduledElapsedTime, ActualElapsedTime, AirTime,
       CAST(Cancelled AS BIGINT) AS Cancelled, CarrierDelayMinutes, WeatherDelayMinutes, NASDelayMinutes,
       SecurityDelayMinutes, LateAircraftDelayMinutes,
       round(DepartureTemperature) + 0.0 AS DepartureTemperature, round(DepartureDewPoint) + 0.0 AS DepartureDewPoint,
       round(DepartureHumidity) + 0.0 AS DepartureHumidity, round(DeparturePrecipitation) + 0.0 AS DeparturePrecipitation,
       round(DepartureWindSpeed) + 0.0 AS DepartureWindSpeed, round(DeparturePressure) + 0.0 AS DeparturePressure,
       DepartureWeatherCondition, CAST(DepartureExtremeWeather AS BIGINT) AS DepartureExtremeWeather,
       round(ArrivalTemperature) + 0.0 AS ArrivalTemperature, round(ArrivalDewPoint) + 0.0 AS ArrivalDewPoint,
       round(ArrivalHumidity) + 0.0 AS ArrivalHumidity, round(ArrivalPrecipitation) + 0.0 AS ArrivalPrecipitation,
       round(ArrivalWindSpeed) + 0.0 AS ArrivalWindSpeed, round(ArrivalPressure) + 0.0 AS ArrivalPressure,
       ArrivalWeatherCondition, CAST(ArrivalExtremeWeather AS BIGINT) AS ArrivalExtremeWeather,
       CAST(coalesce(WeatherDelayMinutes, 0) > 0 AS BIGINT) AS WeatherDelayed
FROM filled_flights
