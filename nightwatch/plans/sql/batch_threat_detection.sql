-- uses: _threats
SELECT *, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS event_date FROM _threats
