SELECT account_number, (month + INTERVAL 1 MONTH)::DATE AS first_month,
    (next_billed - INTERVAL 1 MONTH)::DATE AS last_month,
    (date_diff('month', month, next_billed) - 1)::INTEGER AS missed_months
FROM (
    SELECT *, lead(month) OVER (PARTITION BY account_number ORDER BY month) AS next_billed
    FROM (
        SELECT DISTINCT account_number, date_trunc('month', printed_at) AS month
        FROM ({{bill_extract}})
        WHERE doc_type = 'BILL' AND account_number IS NOT NULL AND printed_at IS NOT NULL
    )
)
WHERE missed_months > 0
