-- uses: delay_totals
SELECT DelayType, DelayTypeMinutes, MinFlightDate, MaxFlightDate, TotalFlights,
       TotalDepartureDelayed AS TotalDelayedFlights, TotalDepartureDelayMinutes AS TotalDelayedMinutes,
       AvgDepartureDelayMinutes AS AvgDepartureDelayedMinutes
FROM (SELECT 'Carrier' AS DelayType, TotalCarrierDelayMinutes AS DelayTypeMinutes, * FROM delay_totals
      UNION ALL SELECT 'Weather', TotalWeatherDelayMinutes, * FROM delay_totals
      UNION ALL SELECT 'National Airspace System', TotalNASDelayMinutes, * FROM delay_totals
      UNION ALL SELECT 'Security', TotalSecurityDelayMinutes, * FROM delay_totals
      UNION ALL SELECT 'Late Aircraft', TotalLateAircraftDelayMinutes, * FROM delay_totals) t
