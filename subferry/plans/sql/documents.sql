-- Each bill and receipt with a readable amount, once.
SELECT * FROM ({{bill_extract}}) WHERE doc_type IN ('BILL', 'RECEIPT') AND amount_cents IS NOT NULL
