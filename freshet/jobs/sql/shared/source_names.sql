SELECT unnest(['ticker', 'sale_payments', 'exchanges', 'symbols_meta', 'sales_transactions', 'stores', 'item_catalog'])
