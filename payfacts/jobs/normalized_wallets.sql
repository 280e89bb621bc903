-- Wallets in the fact's account shape: id, identity and currency code copied as they are.
SELECT
    wallet_id,
    account.id AS account_id,
    account."identity" AS account_identity,
    account.currency.symbolic_code AS account_currency,
    (account IS NOT NULL AND account.id IS NOT NULL AND account.currency.symbolic_code IS NOT NULL) AS complete
FROM wallets
