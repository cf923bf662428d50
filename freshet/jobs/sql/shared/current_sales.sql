SELECT * FROM {{ ref('sales_log') }}
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY snapshot_id DESC) = 1 AND op <> 'delete'
