SELECT transaction_id, trans_date, sale_price, city, region, category, vendor
FROM {{ ref('sales_model') }}
ORDER BY trans_date NULLS LAST, transaction_id
