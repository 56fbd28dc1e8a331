-- uses: dashboard
SELECT OriginState, cause_minutes,
       CASE WHEN cause_minutes <> 0 THEN c / cause_minutes END AS carrier_share,
       CASE WHEN cause_minutes <> 0 THEN w / cause_minutes END AS weather_share,
       CASE WHEN cause_minutes <> 0 THEN n / cause_minutes END AS nas_share,
       CASE WHEN cause_minutes <> 0 THEN s / cause_minutes END AS security_share,
       CASE WHEN cause_minutes <> 0 THEN l / cause_minutes END AS late_aircraft_share
FROM (SELECT OriginState, sum(CarrierDelayMinutes) c, sum(WeatherDelayMinutes) w, sum(NASDelayMinutes) n,
             sum(SecurityDelayMinutes) s, sum(LateAircraftDelayMinutes) l,
             coalesce(sum(CarrierDelayMinutes), 0) + coalesce(sum(WeatherDelayMinutes), 0)
             + coalesce(sum(NASDelayMinutes), 0) + coalesce(sum(SecurityDelayMinutes), 0)
             + coalesce(sum(LateAircraftDelayMinutes), 0) AS cause_minutes,
             count(*) FILTER (WHERE CarrierDelayMinutes IS NOT NULL OR WeatherDelayMinutes IS NOT NULL
                 OR NASDelayMinutes IS NOT NULL OR SecurityDelayMinutes IS NOT NULL
                 OR LateAircraftDelayMinutes IS NOT NULL) AS n_any
      FROM dashboard GROUP BY OriginState) t
WHERE n_any > 0
