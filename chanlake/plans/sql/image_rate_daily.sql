WITH
/*lake*/
out AS (
    SELECT f.channel_name, d.full_date, count(*)::BIGINT AS messages,
           count(*) FILTER (WHERE f.has_image)::BIGINT AS messages_with_images,
           100.0 * count(*) FILTER (WHERE f.has_image) / count(*) AS image_rate_pct
    FROM fct_messages f JOIN dim_dates d ON d.date_key = f.date_key
    GROUP BY f.channel_name, d.full_date
)
SELECT * FROM out
