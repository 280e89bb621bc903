-- Records whose broker timestamp is more than an hour after the envelope's created_at.
WITH records AS (
    SELECT topic, "partition", "offset", "timestamp", CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS text FROM invoice_records
    UNION ALL
    SELECT topic, "partition", "offset", "timestamp", CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS text FROM withdrawal_records
),
envelopes AS (
    SELECT topic, "partition", "offset", "timestamp",
           json_extract_string(text, '$.event.source_id') AS source_id,
           CAST(json_extract(text, '$.event.event_id') AS BIGINT) AS event_id,
           try(CAST(json_extract_string(text, '$.event.created_at') AS TIMESTAMPTZ)) AS event_ts
    FROM records
    WHERE json_type(text) = 'OBJECT'
      AND json_type(json_extract(text, '$.event')) = 'OBJECT'
      AND json_type(json_extract(text, '$.event.source_id')) = 'VARCHAR'
      AND json_type(json_extract(text, '$.event.event_id')) IN ('BIGINT', 'UBIGINT')
)
SELECT topic, "partition", "offset", source_id, event_id,
       CAST(floor((epoch_us("timestamp"::TIMESTAMPTZ) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS lag_seconds
FROM envelopes
WHERE event_ts IS NOT NULL AND epoch_us("timestamp"::TIMESTAMPTZ) - epoch_us(event_ts) > 3600000000
