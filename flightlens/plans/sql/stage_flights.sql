-- uses: staged_flights
SELECT * FROM staged_flights
