-- uses: dashboard
SELECT airport, count(*) FILTER (WHERE dep) AS departures, avg(taxi) FILTER (WHERE dep) AS avg_taxi_out,
       count(*) FILTER (WHERE NOT dep) AS arrivals, avg(taxi) FILTER (WHERE NOT dep) AS avg_taxi_in
FROM (SELECT OriginAirport AS airport, true AS dep, TaxiOutTime AS taxi FROM dashboard
      UNION ALL SELECT DestinationAirport, false, TaxiInTime FROM dashboard) r
GROUP BY airport
