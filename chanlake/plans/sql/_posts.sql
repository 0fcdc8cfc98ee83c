-- Exported posts to the records landed in the lake, as CTEs.
entries AS (
    SELECT regexp_replace(t.x, '^\s+|\s+$', '', 'g') AS channel, t.ordinality AS raw_pos
    FROM scrape_settings s, unnest(string_split(s.value, ',')) WITH ORDINALITY AS t(x, ordinality)
    WHERE s.setting = 'TELEGRAM_CHANNELS'
),
listed AS (
    SELECT channel, min(raw_pos) AS first_pos, max(raw_pos) AS last_pos FROM entries WHERE channel <> '' GROUP BY channel
),
runs AS (
    SELECT p.*, (p.fetched_at AT TIME ZONE 'UTC')::DATE AS scrape_date, l.last_pos,
           row_number() OVER (PARTITION BY p.channel, (p.fetched_at AT TIME ZONE 'UTC')::DATE, p.post_id
                              ORDER BY p.fetched_at DESC) AS rn
    FROM channel_posts p JOIN listed l ON l.channel = p.channel
),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY channel, scrape_date ORDER BY post_id DESC) AS k,
           lower(replace(channel, ' ', '_')) AS channel_slug
    FROM runs WHERE rn = 1
),
winners AS (
    SELECT *, max(last_pos) OVER (PARTITION BY scrape_date, channel_slug) AS win_pos FROM kept WHERE k <= 100
),
landed_posts AS (
    SELECT scrape_date, channel_slug, post_id AS message_id, channel AS channel_name,
           posted_at AT TIME ZONE 'UTC' AS message_date,
           text AS message_text, photo IS NOT NULL AS has_media,
           CASE WHEN photo IS NOT NULL AND downloaded THEN 'data/raw/images/' || channel || '/' || post_id::VARCHAR || '.jpg' END AS image_path,
           views, forwards
    FROM winners WHERE last_pos = win_pos
),
