-- Withdrawals paid within a day after their destination was switched to another card or wallet.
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
    SELECT source_id, event_id, "offset", payload,
           CASE WHEN regexp_full_match(created_at,
                    '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(regexp_replace(created_at, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ) END AS event_ts,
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
),
paid AS (
    SELECT DISTINCT ON (source_id) source_id, event_id, event_ts FROM changes
    WHERE change_arm = 'status_changed' AND status = 'succeeded' AND event_ts IS NOT NULL
    ORDER BY source_id, event_id, event_ts
),
created AS (
    SELECT DISTINCT ON (source_id, event_id) source_id, event_id,
           json_extract_string(payload, '$.change.created.destination_id') AS destination_id,
           CAST(json_extract(payload, '$.change.created.body.amount') AS BIGINT) AS amount,
           json_extract_string(payload, '$.change.created.body.currency.symbolic_code') AS currency
    FROM changes WHERE change_arm = 'created' ORDER BY source_id, event_id, "offset" DESC
),
payouts AS (
    SELECT p.source_id, c.destination_id, c.amount, c.currency, p.event_ts AS paid_at
    FROM paid p ASOF JOIN created c ON p.source_id = c.source_id AND p.event_id >= c.event_id
),
targets AS (
    SELECT DISTINCT destination_id, valid_from,
           CASE WHEN resource.bank_card IS NOT NULL THEN 'bank_card'
                WHEN resource.crypto_wallet IS NOT NULL THEN 'crypto_wallet'
                WHEN resource.digital_wallet IS NOT NULL THEN 'digital_wallet' END AS type,
           coalesce(resource.bank_card.bank_card.token, resource.crypto_wallet.crypto_wallet.id,
                    resource.digital_wallet.digital_wallet.id) AS target
    FROM destination_versions
),
ordered AS (
    SELECT *, row_number() OVER w AS version, lag(type) OVER w AS old_type, lag(target) OVER w AS old_target
    FROM targets WINDOW w AS (PARTITION BY destination_id ORDER BY valid_from)
),
switches AS (
    SELECT * FROM ordered
    WHERE version > 1 AND (type IS DISTINCT FROM old_type OR target IS DISTINCT FROM old_target)
)
SELECT p.source_id, p.destination_id, p.amount, p.currency,
       p.paid_at AT TIME ZONE 'UTC' AS paid_at, s.valid_from::TIMESTAMPTZ AT TIME ZONE 'UTC' AS changed_at,
       s.old_type, s.old_target, s.type AS new_type, s.target AS new_target
FROM payouts p ASOF JOIN switches s ON p.destination_id = s.destination_id AND p.paid_at >= s.valid_from
WHERE p.paid_at <= s.valid_from + INTERVAL 86400 SECONDS
