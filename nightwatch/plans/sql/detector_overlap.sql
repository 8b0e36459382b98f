-- uses: detect_all_rules
SELECT CAST("timestamp" AS DATE) AS day, a.rule AS rule_a, b.rule AS rule_b, count(*) AS shared_events
FROM detect_all_rules, unnest(rules) AS a(rule), unnest(rules) AS b(rule)
WHERE a.rule <= b.rule
GROUP BY ALL
