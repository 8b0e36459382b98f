-- uses: valid_logs
WITH times AS (
    SELECT DISTINCT source_ip, destination_ip, epoch_us("timestamp") AS moment FROM valid_logs WHERE destination_ip IS NOT NULL
),
gaps AS (
    SELECT source_ip, destination_ip, moment - lag(moment) OVER (PARTITION BY source_ip, destination_ip ORDER BY moment) AS gap FROM times
),
medians AS (
    SELECT source_ip, destination_ip, count(*) AS connections, quantile_disc(gap, 0.5) AS interval_us
    FROM gaps GROUP BY ALL HAVING count(*) >= 10
)
SELECT source_ip, destination_ip, connections, interval_us,
    count(*) FILTER (WHERE abs(gap - interval_us) * 5 <= interval_us) / (connections - 1) AS steadiness
FROM medians JOIN gaps USING (source_ip, destination_ip) WHERE gap IS NOT NULL
GROUP BY source_ip, destination_ip, connections, interval_us
