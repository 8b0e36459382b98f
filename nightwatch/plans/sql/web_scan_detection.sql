-- uses: parse_web_logs
WITH errors AS (
    SELECT *, CASE WHEN len(string_split(message, ' ')) >= 2 THEN string_split(message, ' ')[2] END AS path
    FROM parse_web_logs WHERE "timestamp" IS NOT NULL AND status BETWEEN 400 AND 499
),
counted AS (
    SELECT a.*, (SELECT count(DISTINCT b.path) FROM errors b WHERE b.source_ip = a.source_ip
                   AND epoch_us(b."timestamp") BETWEEN epoch_us(a."timestamp") - 60000000 AND epoch_us(a."timestamp"))
        AS distinct_paths
    FROM errors a
)
SELECT line_id, "timestamp", source_ip, path, distinct_paths, 'PORT_SCAN' AS threat_type
FROM counted WHERE distinct_paths > 10
