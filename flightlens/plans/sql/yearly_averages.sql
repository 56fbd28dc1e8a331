-- uses: yearly_totals
SELECT round(avg(TotalFlights)) + 0.0 AS YearlyAvgTotalFlights,
       round(avg(TotalDepartureDelayed)) + 0.0 AS YearlyAvgTotalDepartureDelayed,
       round(avg(TotalDepartureDelayMinutes)) + 0.0 AS YearlyAvgTotalDepartureDelayMinutes
FROM yearly_totals
