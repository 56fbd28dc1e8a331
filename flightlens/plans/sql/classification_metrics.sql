-- uses: dashboard
SELECT n AS "rows", hit / n AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp = 0 OR tp + fn = 0 OR (4 * tp / (tp + fp) + tp / (tp + fn)) = 0 THEN 0
            ELSE 5 * (tp / (tp + fp)) * (tp / (tp + fn)) / (4 * tp / (tp + fp) + tp / (tp + fn)) END AS f2
FROM (SELECT count(*) AS n,
             count(*) FILTER (WHERE DepartureDelayed = CAST(ScheduledDepartureHour >= 17 AS INTEGER)) AS hit,
             count(*) FILTER (WHERE DepartureDelayed = 1 AND ScheduledDepartureHour >= 17) AS tp,
             count(*) FILTER (WHERE DepartureDelayed = 0 AND ScheduledDepartureHour >= 17) AS fp,
             count(*) FILTER (WHERE DepartureDelayed = 1 AND ScheduledDepartureHour < 17) AS fn
      FROM dashboard) t
