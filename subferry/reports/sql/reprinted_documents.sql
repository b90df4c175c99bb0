SELECT min(ord) AS ord, account_number, printed_at, doc_type, count(*) - 1 AS reprints,
    (count(*) - 1) * if(doc_type = 'BILL', amount_cents, -amount_cents) AS excess_cents
FROM ({{bill_extract}})
WHERE doc_type IN ('BILL', 'RECEIPT') AND printed_at IS NOT NULL
GROUP BY account_number, account_name, doc_type, amount_due, amount_cents, printed_at
HAVING count(*) > 1
