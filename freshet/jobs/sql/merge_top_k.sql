SELECT * FROM {{ ref('all_time_ranking') }}
