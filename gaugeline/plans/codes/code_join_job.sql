WITH pairs AS (
    SELECT l.seq AS left_seq, r.seq AS right_seq, code, l.event_ms AS left_ms,
        r.event_ms AS right_ms
    FROM codes l JOIN codes r USING (code)
    WHERE abs(l.event_ms::HUGEINT - r.event_ms) <= 3600000
)
SELECT 'interval' AS join_kind, * FROM pairs
UNION ALL
SELECT 'window', * FROM pairs
WHERE (left_ms % 3600000 + 3600000) % 3600000 + (right_ms - left_ms) BETWEEN 0 AND 3599999
