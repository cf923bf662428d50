SELECT * EXCLUDE (op, is_hot) FROM {{ ref('current_sales') }}
