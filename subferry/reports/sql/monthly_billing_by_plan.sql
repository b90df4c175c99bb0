WITH saves AS (
    SELECT account_number, make_timestamp(epoch_us(saved_at)) AS saved_at, last(net_plan ORDER BY ord) AS net_plan
    FROM legacy_client
    WHERE saved_at IS NOT NULL
    GROUP BY ALL
)
SELECT date_trunc('month', printed_at)::DATE AS bill_month, nullif(lower(trim(net_plan, ' ')), '') AS plan_name,
    count(*) AS documents, count(DISTINCT printed.account_number) AS accounts,
    sum(if(doc_type = 'BILL', amount_cents, 0))::BIGINT AS billed,
    sum(if(doc_type = 'RECEIPT', amount_cents, 0))::BIGINT AS received
FROM (FROM ({{documents}}) WHERE printed_at IS NOT NULL) AS printed
ASOF LEFT JOIN saves ON saves.account_number = printed.account_number AND printed_at >= saved_at
GROUP BY bill_month, plan_name
