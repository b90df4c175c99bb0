WITH totals AS (
    SELECT account_number,
        sum(if(doc_type = 'BILL', amount_cents, 0))::BIGINT AS billed,
        sum(if(doc_type = 'RECEIPT', amount_cents, 0))::BIGINT AS received
    FROM ({{documents}})
    WHERE account_number IS NOT NULL
    GROUP BY account_number
)
SELECT account_number, billed, received,
    CASE WHEN regexp_full_match(replace(balance, ',', ''), '-?\d{1,9}(\.\d\d?)?')
        THEN (try_cast(replace(balance, ',', '') AS DECIMAL(14, 2)) * 100)::BIGINT END AS stated,
    stated - (billed - received) AS difference,
    CASE WHEN ord IS NULL THEN 'no_client' WHEN stated IS NULL THEN 'no_balance'
        WHEN difference = 0 THEN 'equal' ELSE 'differs' END AS state
FROM totals
LEFT JOIN ({{current_accounts}}) USING (account_number)
