SELECT * FROM {{ ref('exchanges_log') }}
WHERE NOT is_hot
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_id DESC) = 1 AND op <> 'delete'
