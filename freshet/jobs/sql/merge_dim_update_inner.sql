SELECT transaction_id, trans_date, sale_price, category, vendor, cost, sale_price - cost AS gross_margin,
       if(item.is_hot, 'hot', 'cold') AS layer
FROM {{ ref('cold_sales') }} AS sale
JOIN {{ ref('current_items') }} AS item ON item.id = sale.item_id
