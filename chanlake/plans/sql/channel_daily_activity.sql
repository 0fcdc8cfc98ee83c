WITH
/*lake*/
out AS (
    SELECT strftime(d.full_date, '%Y-%m-%d') AS date, count(*)::BIGINT AS message_count, sum(f.views)::BIGINT AS total_views
    FROM fct_messages f JOIN dim_dates d ON d.date_key = f.date_key
    WHERE f.channel_name = 'VelaPharmaDaily'
    GROUP BY d.full_date
)
SELECT * FROM out ORDER BY date
