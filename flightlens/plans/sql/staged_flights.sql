-- uses: holidays, clean_airlines
-- Staged flights: accepted carriers with a name, required columns present, typed and renamed.
SELECT f.Year, f.Quarter, f.Month, f.DayofMonth AS DayOfMonth, f.DayOfWeek, f.FlightDate,
       f.IATA_CODE_Reporting_Airline AS IATACode, a.Description AS AirlineName,
       f.Origin AS OriginAirport, f.OriginCityName AS OriginCity, f.OriginState,
       f.Dest AS DestinationAirport, f.DestCityName AS DestinationCity, f.DestState AS DestinationState,
       f.CRSDepTime AS ScheduledDepartureTime, f.DepTime AS ActualDepartureTime,
       f.DepDelayMinutes AS DepartureDelayMinutes, f.DepDel15 <> 0 AS DepartureDelayed,
       f.TaxiOut AS TaxiOutTime, f.TaxiIn AS TaxiInTime,
       f.CRSArrTime AS ScheduledArrivalTime, f.ArrTime AS ActualArrivalTime,
       f.ArrDelayMinutes AS ArrivalDelayMinutes, f.ArrDel15 <> 0 AS ArrivalDelayed,
       f.CRSElapsedTime AS ScheduledElapsedTime, f.ActualElapsedTime, f.AirTime,
       f.Cancelled <> 0 AS Cancelled,
       f.CarrierDelay AS CarrierDelayMinutes, f.WeatherDelay AS WeatherDelayMinutes,
       f.NASDelay AS NASDelayMinutes, f.SecurityDelay AS SecurityDelayMinutes,
       f.LateAircraftDelay AS LateAircraftDelayMinutes,
       f.FlightDate IN (SELECT d FROM holidays) AS Holiday,
       CASE WHEN f.CRSDepTime // 100 < 24 AND f.CRSDepTime % 100 < 60 AND f.CRSDepTime >= 0
            THEN make_timestamp(year(f.FlightDate), month(f.FlightDate), day(f.FlightDate), f.CRSDepTime // 100, f.CRSDepTime % 100, 0) END AS ScheduledDepartureTimestamp,
       CASE WHEN f.DepTime // 100 < 24 AND f.DepTime % 100 < 60 AND f.DepTime >= 0
            THEN make_timestamp(year(f.FlightDate), month(f.FlightDate), day(f.FlightDate), f.DepTime // 100, f.DepTime % 100, 0) END AS ActualDepartureTimestamp,
       CASE WHEN f.CRSArrTime // 100 < 24 AND f.CRSArrTime % 100 < 60 AND f.CRSArrTime >= 0
            THEN make_timestamp(year(f.FlightDate), month(f.FlightDate), day(f.FlightDate), f.CRSArrTime // 100, f.CRSArrTime % 100, 0) END AS ScheduledArrivalTimestamp,
       CASE WHEN f.ArrTime // 100 < 24 AND f.ArrTime % 100 < 60 AND f.ArrTime >= 0
            THEN make_timestamp(year(f.FlightDate), month(f.FlightDate), day(f.FlightDate), f.ArrTime // 100, f.ArrTime % 100, 0) END AS ActualArrivalTimestamp,
       f.file_period
FROM flight_records f
JOIN clean_airlines a ON a.Code = f.IATA_CODE_Reporting_Airline
WHERE f.IATA_CODE_Reporting_Airline IN ('9E', 'AA', 'AS', 'B6', 'DL', 'F9', 'G4', 'HA', 'MQ', 'NK', 'OH', 'OO', 'UA', 'WN', 'YX')
  AND f.Year IS NOT NULL AND f.Quarter IS NOT NULL AND f.Month IS NOT NULL AND f.DayofMonth IS NOT NULL
  AND f.DayOfWeek IS NOT NULL AND f.FlightDate IS NOT NULL AND f.IATA_CODE_Reporting_Airline IS NOT NULL
  AND f.Origin IS NOT NULL AND f.OriginCityName IS NOT NULL AND f.OriginState IS NOT NULL
  AND f.Dest IS NOT NULL AND f.DestCityName IS NOT NULL AND f.DestState IS NOT NULL
  AND f.CRSDepTime IS NOT NULL AND f.DepTime IS NOT NULL AND f.DepDelayMinutes IS NOT NULL
  AND f.DepDel15 IS NOT NULL AND f.TaxiOut IS NOT NULL AND f.TaxiIn IS NOT NULL
  AND f.CRSArrTime IS NOT NULL AND f.ArrTime IS NOT NULL AND f.ArrDelayMinutes IS NOT NULL
  AND f.ArrDel15 IS NOT NULL AND f.CRSElapsedTime IS NOT NULL AND f.ActualElapsedTime IS NOT NULL
  AND f.AirTime IS NOT NULL AND f.Cancelled IS NOT NULL
