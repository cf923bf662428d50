SELECT DISTINCT payment_id, transaction_id, amount, paid_at, trans_date, store_id, sale_price,
       if(sale.snapshot_id > ALL (
           SELECT source_snapshot_id FROM model_runs
           WHERE model_name = 'paid_sales' AND source_table = 'sales_transactions'
       ), 'hot', 'cold') AS sale_layer,
       if(payment.snapshot_id > ALL (
           SELECT source_snapshot_id FROM model_runs WHERE model_name = 'paid_sales' AND source_table = 'sale_payments'
       ), 'hot', 'cold') AS payment_layer
FROM sale_payments AS payment
JOIN {{ ref('current_sales') }} AS sale USING (transaction_id)
