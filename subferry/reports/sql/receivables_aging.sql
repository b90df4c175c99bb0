WITH counted AS (FROM ({{documents}}) WHERE account_number IS NOT NULL AND printed_at < TIMESTAMP '2024-01-01'),
credits AS (
    SELECT account_number,
        greatest(0, sum(CASE WHEN doc_type = 'RECEIPT' THEN amount_cents WHEN amount_cents < 0 THEN -amount_cents END))
            AS credit
    FROM counted
    GROUP BY account_number
),
bills AS (
    SELECT *, sum(amount_cents) OVER (PARTITION BY account_number ORDER BY printed_at, ord) - amount_cents AS older
    FROM counted
    WHERE doc_type = 'BILL' AND amount_cents > 0
)
SELECT ord, account_number, amount_cents, (amount_cents - greatest(credit - older, 0))::BIGINT AS open_cents,
    (DATE '2024-01-01' - printed_at::DATE)::INTEGER AS age_days
FROM bills
JOIN credits USING (account_number)
WHERE open_cents > 0
