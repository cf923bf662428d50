-- Each payment with the sale it pays for. Payments that were loaded twice count once.
SELECT DISTINCT payment.payment_id, sale.transaction_id, payment.amount, payment.paid_at,
       sale.trans_date, sale.store_id, sale.sale_price,
       sale.snapshot_id AS sale_snapshot_id, payment.snapshot_id AS payment_snapshot_id
FROM {{ ref('sales_transactions') }} AS sale
JOIN {{ ref('sale_payments') }} AS payment ON payment.transaction_id = sale.transaction_id
