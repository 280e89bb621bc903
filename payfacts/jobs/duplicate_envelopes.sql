-- Entity events delivered more than once, over the decodable envelopes of both logs.
WITH records AS (
    SELECT 'invoice' AS log, value, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS text FROM invoice_records
    UNION ALL
    SELECT 'withdrawal' AS log, value, CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS text FROM withdrawal_records
),
envelopes AS (
    SELECT log, value,
           json_extract_string(text, '$.event.source_id') AS source_id,
           CAST(json_extract(text, '$.event.event_id') AS BIGINT) AS event_id
    FROM records
    WHERE json_type(text) = 'OBJECT'
      AND json_type(json_extract(text, '$.event')) = 'OBJECT'
      AND json_type(json_extract(text, '$.event.source_id')) = 'VARCHAR'
      AND json_type(json_extract(text, '$.event.event_id')) IN ('BIGINT', 'UBIGINT')
)
SELECT log, source_id, event_id, count(*) AS records, count(DISTINCT value) AS distinct_values
FROM envelopes
GROUP BY log, source_id, event_id
HAVING count(*) > 1
