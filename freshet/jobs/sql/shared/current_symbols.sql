SELECT * FROM {{ ref('symbols_log') }}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY snapshot_id DESC) = 1 AND op <> 'delete'
