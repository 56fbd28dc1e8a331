-- uses: weather_codes
SELECT DISTINCT a.coco, c.condition AS WeatherCondition, c.extreme AS ExtremeWeather
FROM airport_weather a LEFT JOIN weather_codes c ON c.code = a.coco WHERE a.coco IS NOT NULL
