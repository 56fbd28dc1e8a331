-- uses: dashboard
SELECT * FROM dashboard
