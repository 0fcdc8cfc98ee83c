WITH
entries AS (
    SELECT regexp_replace(t.x, '^\s+|\s+$', '', 'g') AS channel, t.ordinality AS raw_pos
    FROM scrape_settings s, unnest(string_split(s.value, ',')) WITH ORDINALITY AS t(x, ordinality)
    WHERE s.setting = 'TELEGRAM_CHANNELS'
),
listed AS (
    SELECT channel, min(raw_pos) AS first_pos, max(raw_pos) AS last_pos FROM entries WHERE channel <> '' GROUP BY channel
),
latest AS (
    SELECT p.*, row_number() OVER (PARTITION BY p.channel, p.post_id ORDER BY p.fetched_at DESC) AS rn
    FROM channel_posts p WHERE p.channel IN (SELECT channel FROM listed)
),
ranked AS (
    SELECT post_id, channel, posted_at AT TIME ZONE 'UTC' AS posted_at, text, photo, downloaded, views, forwards,
           fetched_at AT TIME ZONE 'UTC' AS fetched_at,
           row_number() OVER (PARTITION BY channel ORDER BY post_id DESC)::INTEGER AS rank
    FROM latest WHERE rn = 1
)
SELECT * FROM ranked WHERE rank <= 100
