-- uses: _clean_history
SELECT threat_type, count(*) AS active_threats
FROM _clean_history, (SELECT max(detected_at) AS as_of FROM _clean_history) r
WHERE epoch_us(detected_at) > epoch_us(as_of) - 86400000000 AND detected_at <= as_of
GROUP BY threat_type
