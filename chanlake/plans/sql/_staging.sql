-- Raw messages to staged messages, dimensions and message facts, as CTEs.
staged AS (
    SELECT message_id, channel_name, message_date,
           NULLIF(trim(message_text, ' '), '') AS message_text,
           coalesce(has_media, false) AS has_media,
           NULLIF(trim(image_path, ' '), '') AS image_path,
           greatest(coalesce(views, 0), 0)::INTEGER AS views,
           greatest(coalesce(forwards, 0), 0)::INTEGER AS forwards,
           coalesce(length(NULLIF(trim(message_text, ' '), '')), 0)::INTEGER AS message_length,
           (image_path IS NOT NULL AND image_path <> '') AS has_image,
           loaded_at
    FROM raw_messages
    WHERE message_id IS NOT NULL AND channel_name IS NOT NULL AND message_date IS NOT NULL
      AND message_date <= TIMESTAMP '2026-01-01 00:00:00'
),
channel_agg AS (
    SELECT channel_name, min(message_date) AS first_post_date, max(message_date) AS last_post_date,
           count(*) AS total_posts, sum(views)::HUGEINT AS views_sum
    FROM staged GROUP BY channel_name
),
dim_channels AS (
    SELECT row_number() OVER (ORDER BY channel_name)::BIGINT AS channel_key,
           channel_name,
           CASE WHEN lower(channel_name) LIKE '%pharma%' THEN 'Pharmaceutical'
                WHEN lower(channel_name) LIKE '%cosmet%' THEN 'Cosmetics'
                WHEN lower(channel_name) LIKE '%chem%' THEN 'Medical'
                WHEN lower(channel_name) LIKE '%lobelia%' THEN 'Cosmetics'
                WHEN lower(channel_name) LIKE '%tikvah%' THEN 'Pharmaceutical'
                ELSE 'Medical' END AS channel_type,
           first_post_date, last_post_date, total_posts::BIGINT AS total_posts,
           (((200 * views_sum + total_posts) // (2 * total_posts)) / 100)::DECIMAL(12, 2) AS avg_views
    FROM channel_agg
),
date_bounds AS (
    SELECT min(message_date::DATE) AS lo, max(message_date::DATE) AS hi FROM staged
),
dim_dates AS (
    SELECT (year(d) * 10000 + month(d) * 100 + day(d))::INTEGER AS date_key,
           d AS full_date,
           dayofweek(d)::INTEGER AS day_of_week,
           rpad(dayname(d), 9, ' ') AS day_name,
           day(d)::INTEGER AS day_of_month,
           weekofyear(d)::INTEGER AS week_of_year,
           month(d)::INTEGER AS month,
           rpad(monthname(d), 9, ' ') AS month_name,
           quarter(d)::INTEGER AS quarter,
           year(d)::INTEGER AS year,
           dayofweek(d) IN (0, 6) AS is_weekend
    FROM (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS d FROM date_bounds WHERE lo IS NOT NULL)
),
fct_messages AS (
    SELECT s.message_id, c.channel_key, dd.date_key, s.channel_name, s.message_text, s.message_length,
           s.views, s.forwards, s.has_media, s.has_image, s.message_date, s.loaded_at
    FROM staged s
    LEFT JOIN dim_channels c ON c.channel_name = s.channel_name
    LEFT JOIN dim_dates dd ON dd.full_date = s.message_date::DATE
),
