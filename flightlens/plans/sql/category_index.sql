-- uses: dashboard
SELECT "column", value, count,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value COLLATE "binary") - 1 AS DOUBLE) AS "index",
       CAST(count(*) OVER (PARTITION BY "column") AS DOUBLE) AS unseen_index
FROM (
  SELECT 'Quarter' AS "column", CAST(Quarter AS VARCHAR) AS value, count(*) AS count FROM dashboard WHERE Quarter IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'Month' AS "column", CAST(Month AS VARCHAR) AS value, count(*) AS count FROM dashboard WHERE Month IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'DayOfWeek' AS "column", CAST(DayOfWeek AS VARCHAR) AS value, count(*) AS count FROM dashboard WHERE DayOfWeek IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'AirlineName' AS "column", CAST(AirlineName AS VARCHAR) AS value, count(*) AS count FROM dashboard WHERE AirlineName IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'OriginState' AS "column", CAST(OriginState AS VARCHAR) AS value, count(*) AS count FROM dashboard WHERE OriginState IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'DestinationState' AS "column", CAST(DestinationState AS VARCHAR) AS value, count(*) AS count FROM dashboard WHERE DestinationState IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'DepartureWeatherCondition' AS "column", CAST(DepartureWeatherCondition AS VARCHAR) AS value, count(*) AS count FROM dashboard WHERE DepartureWeatherCondition IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'ArrivalWeatherCondition' AS "column", CAST(ArrivalWeatherCondition AS VARCHAR) AS value, count(*) AS count FROM dashboard WHERE ArrivalWeatherCondition IS NOT NULL GROUP BY 2
) t
