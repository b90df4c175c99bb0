SELECT ord, account_number, printed_at, doc_type, row_number() OVER ledger AS line_number,
    if(doc_type = 'BILL', amount_cents, -amount_cents) AS change_cents,
    (sum(change_cents) OVER ledger)::BIGINT AS balance_cents
FROM ({{documents}})
WHERE account_number IS NOT NULL AND printed_at IS NOT NULL
WINDOW ledger AS (PARTITION BY account_number ORDER BY printed_at, ord)
