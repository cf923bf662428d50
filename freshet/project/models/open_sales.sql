-- The sales that are not paid in full, with what is still owed.
SELECT * FROM (
    SELECT sale.transaction_id, sale.store_id, trunc(sale.trans_date, 'month') AS trans_month,
           round(sale.sale_price::DECIMAL(28, 6) - coalesce(payments.paid, 0), 2) AS balance
    FROM {{ ref('sales_view') }} AS sale
    LEFT JOIN {{ ref('amounts_paid') }} AS payments ON payments.transaction_id = sale.transaction_id
)
WHERE balance > 0
