WITH subscriptions AS (
    SELECT id FROM target_subscription UNION ALL SELECT account_number FROM ({{new_accounts}})
), attached AS (
    SELECT printed.*, coalesce(own.id, suggested.id) AS subscription_id,
        own.id IS NULL AND suggested.id IS NOT NULL AS relinked
    FROM ({{bill_extract}}) AS printed
    LEFT JOIN ({{orphan_bill_relink}}) AS orphan USING (ord)
    LEFT JOIN subscriptions AS own ON own.id = printed.account_number
    LEFT JOIN subscriptions AS suggested ON suggested.id = orphan.relinked_account
), judged AS (
    SELECT ord, doc_type, amount_cents, subscription_id, relinked,
        CASE WHEN ord > min(ord) OVER (PARTITION BY account_number, account_name, doc_type, amount_due, printed_at)
                THEN 'reprint'
            WHEN coalesce(doc_type NOT IN ('BILL', 'RECEIPT'), true) THEN 'other_type'
            WHEN amount_cents IS NULL THEN 'bad_amount'
            WHEN printed_at IS NULL THEN 'no_date'
            WHEN subscription_id IS NULL THEN 'no_subscription'
            ELSE 'loaded' END AS outcome
    FROM attached
)
SELECT *, CASE WHEN outcome = 'loaded' THEN
    sum(if(doc_type = 'BILL', amount_cents, -amount_cents)) OVER (PARTITION BY subscription_id, outcome)::BIGINT
END AS opening_cents
FROM judged
