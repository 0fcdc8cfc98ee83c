WITH
/*lake*/
terms AS (
    SELECT unnest(regexp_extract_all(lower(message_text), '[a-z]{3,}')) AS term
    FROM fct_messages WHERE message_text IS NOT NULL
),
counts AS (
    SELECT term, count(*)::BIGINT AS mention_count FROM terms
    WHERE term NOT IN ('the', 'a', 'an', 'is', 'are', 'was', 'were', 'to', 'for', 'of', 'in', 'on', 'at', 'and', 'or', 'with', 'this', 'that', 'it', 'as', 'by', 'from', 'be', 'we', 'you', 'your', 'our', 'us', 'have', 'has', 'will', 'available', 'price', 'etb', 'call', 'now', 'new', 'please', 'contact', 'more', 'info', 'information', 'order', 'free', 'delivery')
    GROUP BY term
)
SELECT term, mention_count FROM counts ORDER BY mention_count DESC, term ASC LIMIT 10
