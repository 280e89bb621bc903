-- Each invoice's merchant reference (party and shop) from its latest invoice_created change.
WITH raw AS (
    SELECT key, "offset", try(decode(value)) AS text FROM invoice_records
),
records AS (
    SELECT key, "offset", CASE WHEN json_valid(text) THEN text END AS text FROM raw
),
envelopes AS (
    SELECT key, "offset",
           json_extract_string(text, '$.event.source_id') AS source_id,
           CAST(json_extract(text, '$.event.event_id') AS BIGINT) AS event_id,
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
lists AS (
    SELECT key, "offset", source_id, event_id, json_extract(payload, '$.invoice_changes[*]') AS changes
    FROM payloads
    WHERE json_type(payload) = 'OBJECT' AND json_type(json_extract(payload, '$.invoice_changes')) = 'ARRAY'
),
changes AS (
    SELECT key, "offset", source_id, event_id,
           unnest(changes) AS change,
           CAST(unnest(range(len(changes))) AS INTEGER) AS change_idx
    FROM lists
),
created AS (
    SELECT source_id, event_id, change_idx, json_extract(change, '$.invoice_created.invoice') AS invoice
    FROM changes
    WHERE json_type(json_extract(change, '$.invoice_created')) = 'OBJECT'
),
latest AS (
    SELECT source_id, arg_max({'invoice': invoice, 'event_id': event_id}, (event_id, change_idx)) AS c
    FROM created
    GROUP BY source_id
)
SELECT source_id,
       json_extract_string(c.invoice, '$.id') AS invoice_id,
       json_extract_string(c.invoice, '$.owner_id') AS party_id,
       json_extract_string(c.invoice, '$.shop_id') AS shop_id,
       c.event_id AS created_event_id
FROM latest
