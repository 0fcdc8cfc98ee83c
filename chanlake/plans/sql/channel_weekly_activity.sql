WITH
/*lake*/
out AS (
    SELECT f.channel_name, isoyear(d.full_date)::INTEGER AS iso_year, weekofyear(d.full_date)::INTEGER AS iso_week,
           (d.full_date - (isodow(d.full_date) - 1) * INTERVAL 1 DAY)::DATE AS week_start,
           count(*)::BIGINT AS messages, sum(f.views)::BIGINT AS total_views
    FROM fct_messages f JOIN dim_dates d ON d.date_key = f.date_key
    GROUP BY ALL
)
SELECT * FROM out
