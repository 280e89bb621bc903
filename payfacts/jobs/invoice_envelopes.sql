-- Invoice records whose value is UTF-8 JSON of an object with a text source_id and an integer event_id.
WITH records AS (
    SELECT topic, "partition", "offset", key,
           CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS text
    FROM invoice_records
)
SELECT topic, "partition", "offset", key,
       json_extract_string(text, '$.event.source_ns') AS source_ns,
       json_extract_string(text, '$.event.source_id') AS source_id,
       CAST(json_extract(text, '$.event.event_id') AS BIGINT) AS event_id,
       json_extract_string(text, '$.event.created_at') AS created_at,
       json_extract_string(text, '$.event.data') AS data
FROM records
WHERE json_type(text) = 'OBJECT'
  AND json_type(json_extract(text, '$.event')) = 'OBJECT'
  AND json_type(json_extract(text, '$.event.source_id')) = 'VARCHAR'
  AND json_type(json_extract(text, '$.event.event_id')) IN ('BIGINT', 'UBIGINT')
