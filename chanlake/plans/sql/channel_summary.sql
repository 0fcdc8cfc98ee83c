WITH
/*lake*/
out AS (
    SELECT channel_name, channel_type, total_posts, coalesce(avg_views::DOUBLE, 0.0) AS avg_views,
           first_post_date, last_post_date
    FROM dim_channels WHERE channel_name = 'VelaPharmaDaily'
)
SELECT * FROM out
