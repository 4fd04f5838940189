-- The usable rows of each input table, as views for the statements beside the queries.
WITH
readings AS (
    SELECT *, (temperature - 32) * (5e0 / 9e0) AS celsius,
        TRY_CAST(regexp_extract(sensor_id, '^[^_]*_([+-]?[0-9]+)(_|$)', 1) AS INTEGER) AS sensor_no
    FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL AND isfinite(temperature)
),
changes AS (
    SELECT *, lag(temperature) OVER w AS previous, abs(temperature - previous) AS diff,
        lag(event_ms) OVER w AS previous_ms, lead(event_ms) OVER w AS next_ms
    FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY event_ms, seq)
),
jumps AS (SELECT * FROM changes WHERE diff > 5),
arrivals AS (
    SELECT *, max(event_ms) OVER (
        ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS frontier_ms
    FROM readings
),
thresholds AS (
    SELECT * FROM threshold_feed
    WHERE sensor_id IS NOT NULL AND event_ms IS NOT NULL AND isfinite(threshold)
),
threshold_versions AS (
    SELECT sensor_id, event_ms, arg_max(threshold, seq) AS threshold FROM thresholds GROUP BY ALL
),
guarded AS (
    SELECT c.*, t.threshold
    FROM changes c
    ASOF LEFT JOIN threshold_versions t ON c.sensor_id = t.sensor_id AND c.event_ms >= t.event_ms
),
updates AS (
    SELECT *, coalesce(issued_ms, -9223372036854775807) AS from_ms FROM rule_updates
    WHERE sensor_id IS NOT NULL AND isfinite(threshold)
),
rule_versions AS (
    SELECT sensor_id, from_ms, max(seq) AS update_seq, arg_max(threshold, seq) AS threshold
    FROM updates GROUP BY ALL
),
codes AS (
    SELECT *, split_part(raw_line, '|', 1) AS code,
        TRY_CAST(regexp_extract(raw_line, '^[^|]*\|([+-]?[0-9]+)(\||$)', 1) AS BIGINT) AS event_ms
    FROM code_lines
),
messages AS (
    SELECT topic_partition, topic_offset, body ->> 'message' AS message,
        TRY_CAST(body ->> 'user' AS BIGINT) AS user_id,
        date_trunc('millisecond', TRY_CAST(body ->> 'timestamp' AS TIMESTAMP)) AS rowtime
    FROM (SELECT DISTINCT *, TRY_CAST(payload AS JSON) AS body FROM topic_records)
    WHERE json_type(body) = 'OBJECT'
        AND ((body ->> 'user') IS NULL
            OR json_type(body, 'user') IN ('BIGINT', 'UBIGINT') AND user_id IS NOT NULL)
        AND ((body ->> 'timestamp') IS NULL
            OR rowtime IS NOT NULL AND regexp_full_match(
                body ->> 'timestamp', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z'))
),
rates AS (
    SELECT r_currency, r_proctime, arg_max(r_rate, seq) AS r_rate FROM rate_history
    WHERE r_currency IS NOT NULL AND r_rate IS NOT NULL GROUP BY ALL
),
rated_orders AS (
    SELECT o.*, r.r_rate, r.r_proctime,
        CAST(CAST(o.revenue AS DECIMAL(38, 4)) * r.r_rate AS DECIMAL(38, 4)) AS base_amount
    FROM customer_orders o
    ASOF LEFT JOIN rates r ON o.currency = r.r_currency AND o.ordered_at >= r.r_proctime
),
csv_orders AS (
    SELECT seq, TRY_CAST(f[1] AS BIGINT) AS order_id, TRY_CAST(f[2] AS BIGINT) AS c_id,
        f[3] AS c_name, f[4] AS c_country, TRY_CAST(f[5] AS DECIMAL(18, 4)) AS revenue,
        f[6] AS currency, TRY_CAST(f[7] AS TIMESTAMP) AS ordered_at
    FROM (
        SELECT seq, [
            nullif(if(text LIKE '"%', replace(text[2:-2], '""', '"'), text), '')
            FOR text IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^",]*)', 1)
        ] AS f
        FROM order_csv_lines
        WHERE regexp_full_match(',' || raw_line, '(,("([^"]|"")*"|[^",]*)){7}')
    )
    WHERE order_id IS NOT NULL AND regexp_full_match(f[1], '[+-]?\d+')
        AND (f[2] IS NULL OR c_id IS NOT NULL AND regexp_full_match(f[2], '[+-]?\d+'))
        AND (f[5] IS NULL OR regexp_full_match(f[5], '[+-]?(\d{1,14}(\.\d{0,4})?|\.\d{1,4})'))
        AND (f[7] IS NULL OR ordered_at IS NOT NULL
            AND regexp_full_match(f[7], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d'))
)
