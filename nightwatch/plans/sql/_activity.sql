-- uses: valid_logs
SELECT *,
    CAST(CASE WHEN action = 'DENY' THEN 1 ELSE 0 END AS INTEGER) AS failed_attempts,
    count(*) OVER w5 AS request_count,
    CAST(coalesce(sum(CASE WHEN action = 'DENY' THEN 1 ELSE 0 END) OVER w5, 0) AS BIGINT) AS failed_count
FROM valid_logs
WINDOW w5 AS (PARTITION BY source_ip ORDER BY epoch_us("timestamp") RANGE BETWEEN 300000000 PRECEDING AND CURRENT ROW)
