-- uses: matched_weather
-- Staged flights with weather at either end of their own month.
SELECT * FROM matched_weather WHERE HasDepartureWeather OR HasArrivalWeather
