WITH
entries AS (
    SELECT regexp_replace(t.x, '^\s+|\s+$', '', 'g') AS channel, t.ordinality AS raw_pos
    FROM scrape_settings s, unnest(string_split(s.value, ',')) WITH ORDINALITY AS t(x, ordinality)
    WHERE s.setting = 'TELEGRAM_CHANNELS'
),
listed AS (
    SELECT channel, min(raw_pos) AS first_pos, max(raw_pos) AS last_pos FROM entries WHERE channel <> '' GROUP BY channel
),
posts AS (SELECT channel, count(DISTINCT post_id)::BIGINT AS posts FROM channel_posts GROUP BY channel)
SELECT l.channel, row_number() OVER (ORDER BY l.first_pos)::INTEGER AS position, coalesce(p.posts, 0)::BIGINT AS posts
FROM listed l LEFT JOIN posts p ON p.channel = l.channel
