SELECT s.station_id, m.month, count(h.time) AS "rows", count(DISTINCT h.time) AS hours,
       min(h.time) AS first_time, max(h.time) AS last_time
FROM weather_stations s
CROSS JOIN (SELECT DISTINCT CAST(year(time) * 100 + month(time) AS INTEGER) AS month FROM station_hourly) m
LEFT JOIN station_hourly h ON h.station = s.station_id AND year(h.time) * 100 + month(h.time) = m.month
GROUP BY s.station_id, m.month
