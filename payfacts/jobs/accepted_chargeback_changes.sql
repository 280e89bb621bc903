-- Chargeback status changes that produce chargeback facts: accepted, rejected or cancelled.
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
lists AS (
    SELECT key, "offset", source_id, event_id, created_at, json_extract(payload, '$.invoice_changes[*]') AS changes
    FROM payloads
    WHERE json_type(payload) = 'OBJECT' AND json_type(json_extract(payload, '$.invoice_changes')) = 'ARRAY'
),
changes AS (
    SELECT key, "offset", source_id, event_id, created_at,
           unnest(changes) AS change,
           CAST(unnest(range(len(changes))) AS INTEGER) AS change_idx
    FROM lists
),
paths AS (
    SELECT *,
           json_extract(change, '$.invoice_payment_change.payload.invoice_payment_status_changed.status') AS ps,
           json_extract(change, '$.invoice_payment_change.payload.invoice_payment_refund_change.payload.invoice_payment_refund_status_changed.status') AS rs,
           json_extract(change, '$.invoice_payment_change.payload.invoice_payment_chargeback_change.payload.invoice_payment_chargeback_status_changed.status') AS cs,
           json_type(json_extract(change, '$.invoice_payment_change.payload.invoice_payment_status_changed')) = 'OBJECT' AS is_payment,
           json_type(json_extract(change, '$.invoice_payment_change.payload.invoice_payment_chargeback_change.payload.invoice_payment_chargeback_status_changed')) = 'OBJECT' AS is_chargeback,
           json_type(json_extract(change, '$.invoice_payment_change.payload.invoice_payment_refund_change.payload.invoice_payment_refund_status_changed')) = 'OBJECT' AS is_refund
    FROM changes
),
routed AS (
    SELECT key, "offset", source_id, event_id, change_idx, created_at,
           CASE WHEN is_payment THEN 'payment' WHEN is_chargeback THEN 'chargeback' WHEN is_refund THEN 'refund' END AS kind,
           coalesce(
               list_filter(['pending', 'processed', 'captured', 'cancelled', 'refunded', 'charged_back', 'failed'],
                           lambda a: json_type(json_extract(ps, '$.' || a)) = 'OBJECT')[1],
               list_filter(['pending', 'succeeded', 'failed'],
                           lambda a: json_type(json_extract(rs, '$.' || a)) = 'OBJECT')[1],
               list_filter(['pending', 'accepted', 'rejected', 'cancelled'],
                           lambda a: json_type(json_extract(cs, '$.' || a)) = 'OBJECT')[1]
           ) AS status,
           json_extract_string(change, '$.invoice_payment_change.id') AS payment_id,
           coalesce(json_extract_string(change, '$.invoice_payment_change.payload.invoice_payment_refund_change.id'),
                    json_extract_string(change, '$.invoice_payment_change.payload.invoice_payment_chargeback_change.id')) AS sub_id
    FROM paths
    WHERE coalesce(is_payment, false) OR coalesce(is_chargeback, false) OR coalesce(is_refund, false)
)
SELECT key, "offset", source_id, event_id, change_idx, created_at, payment_id, sub_id AS chargeback_id, status
FROM routed
WHERE kind = 'chargeback' AND status IN ('accepted', 'rejected', 'cancelled')
