SELECT DISTINCT payment_id, transaction_id, paid_at, amount, region, category,
       gross_margin * (amount / nullif(sale_price, 0)) AS margin_collected
FROM sale_payments JOIN {{ ref('sales_model') }} USING (transaction_id)
