WITH
/*lake*/
usage AS (
    SELECT channel_name, count(*)::BIGINT AS total_messages, count(*) FILTER (WHERE has_image)::BIGINT AS messages_with_images
    FROM fct_messages GROUP BY channel_name
),
pct AS (
    -- Python's round(100*k/n, 1): a tie is m = 2000k/n odd; its side is the sign of 20*x - m, computed exactly.
    SELECT *, 100.0 * messages_with_images / total_messages AS x,
           (2000 * messages_with_images) % total_messages = 0
             AND ((2000 * messages_with_images) // total_messages) % 2 = 1 AS tie,
           ((2000 * messages_with_images) // total_messages)::DOUBLE AS m
    FROM usage
)
SELECT channel_name, total_messages, messages_with_images,
       CASE WHEN tie AND sign((16.0 * x - m) + 4.0 * x) <> 0 THEN (m + sign((16.0 * x - m) + 4.0 * x)) / 20.0
            ELSE round_even(x, 1) END AS image_rate_pct
FROM pct
