WITH m AS (
    SELECT line_id, regexp_extract(line,
        '^(\S+) (\S+) (\S+) \[([^\]]*)\] "((?:[^"\\]|\\.)*)" ([0-9]{3}) ([0-9]+|-)(?: "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)")?$',
        ['host', 'ident', 'user', 't', 'request', 'status', 'size']) AS g
    FROM access_lines
    WHERE regexp_full_match(line,
        '(\S+) (\S+) (\S+) \[([^\]]*)\] "((?:[^"\\]|\\.)*)" ([0-9]{3}) ([0-9]+|-)(?: "((?:[^"\\]|\\.)*)" "((?:[^"\\]|\\.)*)")?')
)
SELECT line_id,
    CASE WHEN regexp_full_match(g.t, '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-](0[0-9]|1[0-8])[0-5][0-9]')
         THEN try_strptime(g.t, '%d/%b/%Y:%H:%M:%S %z') END AS "timestamp",
    g.host AS source_ip, CAST(g.status AS INTEGER) AS status,
    CASE WHEN g.size <> '-' THEN try_cast(g.size AS BIGINT) END AS bytes,
    g.request AS message,
    CASE WHEN g.status IN ('401', '403') THEN 'DENY' ELSE 'ALLOW' END AS action,
    CASE WHEN g.status IN ('401', '403') THEN 'WARN' ELSE 'INFO' END AS log_level
FROM m
