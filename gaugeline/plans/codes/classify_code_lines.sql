SELECT seq,
    CASE
        WHEN event_ms IS NULL THEN 'invalid'
        WHEN len(string_split(rtrim(raw_line, '|'), '|')) > 2 THEN 'extra_fields'
        ELSE 'ok'
    END AS status,
    if(event_ms IS NULL, NULL, code) AS code, event_ms
FROM codes
