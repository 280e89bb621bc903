-- Entities whose distinct event ids do not cover every integer from their minimum to their maximum.
WITH records AS (
    SELECT 'invoice' AS log, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS text FROM invoice_records
    UNION ALL
    SELECT 'withdrawal' AS log, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS text FROM withdrawal_records
),
envelopes AS (
    SELECT log,
           json_extract_string(text, '$.event.source_id') AS source_id,
           CAST(json_extract(text, '$.event.event_id') AS BIGINT) AS event_id
    FROM records
    WHERE json_type(text) = 'OBJECT'
      AND json_type(json_extract(text, '$.event')) = 'OBJECT'
      AND json_type(json_extract(text, '$.event.source_id')) = 'VARCHAR'
      AND json_type(json_extract(text, '$.event.event_id')) IN ('BIGINT', 'UBIGINT')
),
spans AS (
    SELECT log, source_id, min(event_id) AS min_event_id, max(event_id) AS max_event_id,
           count(DISTINCT event_id) AS distinct_events
    FROM envelopes
    GROUP BY log, source_id
)
SELECT *, max_event_id - min_event_id + 1 - distinct_events AS missing
FROM spans
WHERE max_event_id - min_event_id + 1 - distinct_events > 0
