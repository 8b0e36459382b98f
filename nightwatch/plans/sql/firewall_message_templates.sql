WITH words AS (
    SELECT line_id, ingest_time, list_filter(string_split_regex(regexp_replace(line, '[0-9]+', '#', 'g'), '[ \t\n\r]+'), lambda w: w <> '') AS found
    FROM firewall_lines
),
placed AS (
    SELECT line_id, ingest_time, word, min(place) AS place
    FROM (SELECT line_id, ingest_time, unnest(found) AS word, generate_subscripts(found, 1) AS place FROM words)
    GROUP BY ALL
),
fixed AS (
    SELECT word FROM placed GROUP BY word
    HAVING count(*) * 100 >= (SELECT count(DISTINCT line_id) FROM placed)
),
named AS (
    SELECT line_id, ingest_time, string_agg(CASE WHEN f.word IS NULL THEN '*' ELSE p.word END, ' ' ORDER BY place) AS template
    FROM placed p LEFT JOIN fixed f USING (word) GROUP BY ALL
)
SELECT template, count(*) AS lines, min(ingest_time) AS first_seen, max(ingest_time) AS last_seen FROM named GROUP BY template
