-- What has been paid for each sale. Payments that were loaded twice count once.
SELECT transaction_id, coalesce(sum(amount::DECIMAL(20, 6)), 0) AS paid
FROM (SELECT DISTINCT payment_id, transaction_id, amount FROM {{ ref('sale_payments') }})
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
