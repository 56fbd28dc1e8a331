-- uses: staged_weather
SELECT * FROM staged_weather
