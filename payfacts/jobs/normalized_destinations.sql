-- Destinations in the fact's resource shape, with the card defaults ('visa', 'UNKNOWN') for missing fields.
WITH tagged AS (
    SELECT destination_id, resource,
           CASE
               WHEN resource.bank_card IS NOT NULL THEN 'bank_card'
               WHEN resource.crypto_wallet IS NOT NULL THEN 'crypto_wallet'
               WHEN resource.digital_wallet IS NOT NULL THEN 'digital_wallet'
           END AS resource_type
    FROM destinations
)
SELECT destination_id, resource_type,
       CASE WHEN resource_type = 'bank_card' THEN resource.bank_card.bank_card.token END AS card_token,
       CASE WHEN resource_type = 'bank_card'
            THEN coalesce(resource.bank_card.bank_card.payment_system.id, 'visa') END AS card_payment_system,
       CASE WHEN resource_type = 'bank_card' THEN coalesce(resource.bank_card.bank_card.bin, 'UNKNOWN') END AS card_bin,
       CASE WHEN resource_type = 'bank_card'
            THEN coalesce(resource.bank_card.bank_card.masked_pan, 'UNKNOWN') END AS card_last_digits,
       CASE WHEN resource_type = 'bank_card' THEN resource.bank_card.bank_card.issuer_country END AS card_issuer_country,
       CASE WHEN resource_type = 'bank_card' THEN resource.bank_card.bank_card.bank_name END AS card_bank_name,
       CASE WHEN resource_type = 'bank_card' THEN resource.bank_card.bank_card.category END AS card_category,
       CASE WHEN resource_type = 'crypto_wallet' THEN resource.crypto_wallet.crypto_wallet.id END AS crypto_id,
       CASE WHEN resource_type = 'crypto_wallet' THEN resource.crypto_wallet.crypto_wallet.currency END AS crypto_currency,
       CASE WHEN resource_type = 'digital_wallet' THEN resource.digital_wallet.digital_wallet.id END AS digital_id,
       CASE WHEN resource_type = 'digital_wallet' AND resource.digital_wallet.digital_wallet."data".webmoney IS NOT NULL
            THEN 'webmoney' END AS digital_provider
FROM tagged
