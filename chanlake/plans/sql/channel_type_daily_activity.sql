WITH
/*lake*/
out AS (
    SELECT c.channel_type, d.full_date, count(*)::BIGINT AS messages, sum(f.views)::BIGINT AS total_views,
           count(DISTINCT f.channel_name)::BIGINT AS channels
    FROM fct_messages f JOIN dim_channels c ON c.channel_key = f.channel_key JOIN dim_dates d ON d.date_key = f.date_key
    GROUP BY c.channel_type, d.full_date
)
SELECT * FROM out
