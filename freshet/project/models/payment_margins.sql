-- The part of a sale's margin that each payment brings in. Reads another model as its dimension.
SELECT payment.payment_id, payment.transaction_id, payment.paid_at, payment.amount,
       sale.region, sale.category,
       sale.gross_margin * try_divide(payment.amount, sale.sale_price) AS margin_collected
FROM {{ ref('sale_payments') }} AS payment
JOIN {{ ref('sales_view') }} AS sale ON sale.transaction_id = payment.transaction_id
