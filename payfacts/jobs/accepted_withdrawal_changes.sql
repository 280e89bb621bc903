-- Withdrawal records whose single change sets the final status succeeded or failed.
WITH raw AS (
    SELECT key, "offset", try(decode(value)) AS text FROM withdrawal_records
),
records AS (
    SELECT key, "offset", CASE WHEN json_valid(text) THEN text END AS text FROM raw
),
envelopes AS (
    SELECT key, "offset",
           json_extract_string(text, '$.event.source_id') AS source_id,
           CAST(json_extract(text, '$.event.event_id') AS BIGINT) AS event_id,
           json_extract_string(text, '$.event.created_at') AS created_at,
           json_extract_string(text, '$.event.data') AS data
    FROM records
    WHERE json_type(text) = 'OBJECT'
      AND json_type(json_extract(text, '$.event')) = 'OBJECT'
      AND json_type(json_extract(text, '$.event.source_id')) = 'VARCHAR'
      AND json_type(json_extract(text, '$.event.event_id')) IN ('BIGINT', 'UBIGINT')
),
payloads AS (
    SELECT *, CASE WHEN json_valid(data) THEN data END AS payload FROM envelopes
),
changes AS (
    SELECT key, "offset", source_id, event_id, created_at,
           CASE
               WHEN json_type(json_extract(payload, '$.change.created')) = 'OBJECT' THEN 'created'
               WHEN json_type(json_extract(payload, '$.change.route')) = 'OBJECT' THEN 'route'
               WHEN json_type(json_extract(payload, '$.change.status_changed')) = 'OBJECT' THEN 'status_changed'
           END AS change_arm,
           CASE
               WHEN json_type(json_extract(payload, '$.change.status_changed.status.pending')) = 'OBJECT' THEN 'pending'
               WHEN json_type(json_extract(payload, '$.change.status_changed.status.succeeded')) = 'OBJECT' THEN 'succeeded'
               WHEN json_type(json_extract(payload, '$.change.status_changed.status.failed')) = 'OBJECT' THEN 'failed'
           END AS status
    FROM payloads
    WHERE json_type(payload) = 'OBJECT'
)
SELECT key, "offset", source_id, event_id, created_at, status
FROM changes
WHERE change_arm = 'status_changed' AND status IN ('succeeded', 'failed')
