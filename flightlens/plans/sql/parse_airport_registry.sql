SELECT line_no, CAST(len(f) AS INTEGER) AS field_count, f[1] AS icao,
       CASE WHEN f[2] IS NULL OR f[2] = '' OR f[2] = 'N/A' THEN NULL ELSE f[2] END AS iata,
       f[3] AS name, f[4] AS city, f[5] AS country,
       TRY_CAST(trim(f[15]) AS DOUBLE) AS latitude, TRY_CAST(trim(f[16]) AS DOUBLE) AS longitude
FROM (SELECT line_no, string_split(record, ':') AS f FROM airport_registry WHERE record <> '') t
