-- uses: staged_weather
-- Staged weather rows inside their own feed month.
SELECT * FROM staged_weather
WHERE "Timestamp" >= make_timestamp(feed_period // 100, feed_period % 100, 1, 0, 0, 0)
  AND "Timestamp" < make_timestamp(feed_period // 100, feed_period % 100, 1, 0, 0, 0) + INTERVAL 1 MONTH
