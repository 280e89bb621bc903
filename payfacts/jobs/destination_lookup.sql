-- Each accepted withdrawal change with the current destination named by its as-of state.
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
           END AS status,
           CASE WHEN json_type(json_extract(payload, '$.change.created.body.amount')) IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(payload, '$.change.created.body.amount') AS BIGINT) END AS amount,
           json_extract_string(payload, '$.change.created.body.currency.symbolic_code') AS currency,
           json_extract_string(payload, '$.change.created.wallet_id') AS wallet_id,
           json_extract_string(payload, '$.change.created.destination_id') AS destination_id,
           CASE WHEN json_type(json_extract(payload, '$.change.route.provider_id')) IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(payload, '$.change.route.provider_id') AS INTEGER) END AS provider_id,
           CASE WHEN json_type(json_extract(payload, '$.change.route.terminal_id')) IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(payload, '$.change.route.terminal_id') AS INTEGER) END AS terminal_id
    FROM payloads
    WHERE json_type(payload) = 'OBJECT'
),
states AS (
    SELECT * FROM changes WHERE change_arm IN ('created', 'route')
),
versions AS (
    SELECT DISTINCT source_id, event_id AS version FROM states
),
latest_created AS (
    SELECT v.source_id, v.version,
           arg_max({'amount': s.amount, 'currency': s.currency, 'wallet_id': s.wallet_id,
                    'destination_id': s.destination_id}, (s.event_id, s."offset")) AS c
    FROM versions v JOIN states s
      ON s.source_id = v.source_id AND s.event_id <= v.version AND s.change_arm = 'created'
    GROUP BY v.source_id, v.version
),
accepted AS (
    SELECT source_id, event_id FROM changes
    WHERE change_arm = 'status_changed' AND status IN ('succeeded', 'failed')
),
seen AS (
    SELECT a.source_id, a.event_id, v.version
    FROM accepted a ASOF LEFT JOIN versions v ON a.source_id = v.source_id AND a.event_id >= v.version
),
named AS (
    SELECT s.source_id, s.event_id, c.c.wallet_id AS wallet_id, c.c.destination_id AS destination_id
    FROM seen s LEFT JOIN latest_created c ON c.source_id = s.source_id AND c.version = s.version
)
SELECT n.source_id, n.event_id, n.destination_id, d.destination_id IS NOT NULL AS destination_found,
       CASE
           WHEN d.resource.bank_card IS NOT NULL THEN 'bank_card'
           WHEN d.resource.crypto_wallet IS NOT NULL THEN 'crypto_wallet'
           WHEN d.resource.digital_wallet IS NOT NULL THEN 'digital_wallet'
       END AS resource_type
FROM named n LEFT JOIN destinations d ON d.destination_id = n.destination_id
