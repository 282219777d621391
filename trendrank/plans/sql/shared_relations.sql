WITH RECURSIVE
page_views AS (
    SELECT *, DATE '1970-01-01' + CAST(ts_s // 86400 AS INTEGER) AS view_date
    FROM shop_actions
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts_s IS NOT NULL
),
windowed_views AS (
    SELECT page_views.*, (ts_s // 300 + i) * 300000 AS window_end_ms FROM page_views, range(1, 13) AS slides(i)
),
counts AS (SELECT item_id, window_end_ms, count(*) AS cnt FROM windowed_views GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS row_num FROM counts),
top_five AS (SELECT * FROM ranked WHERE row_num <= 5),
watermarks AS (
    SELECT received_at,
           max(max(ts_s)) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_s
    FROM shop_actions
    GROUP BY received_at
),
steps AS (
    SELECT user_id, lag(item_id) OVER in_order AS src, item_id AS dst
    FROM page_views
    WHERE user_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts_s, action_id)
    QUALIFY src <> dst AND ts_s - lag(ts_s) OVER in_order <= 1800
),
file_events AS (
    SELECT file_name, line_no,
           TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id,
           TRY_CAST(f[3] AS INTEGER) AS category_id, f[4] AS behavior, TRY_CAST(f[5] AS BIGINT) AS ts_s
    FROM (SELECT *, string_split(line_text, ',') AS f FROM action_lines)
    WHERE regexp_full_match(line_text, '(?s)([+-]?[0-9]+,){3}[^,]*,[+-]?[0-9]+(,.*)?')
      AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts_s BETWEEN 0 AND 9999999999
),
file_counts AS (
    SELECT item_id, (ts_s // 300 + i) * 300000 AS window_end_ms, count(*) AS cnt
    FROM file_events, range(1, 13) AS slides(i)
    WHERE behavior = 'pv'
    GROUP BY ALL
),
file_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY window_end_ms ORDER BY cnt DESC, item_id) AS row_num FROM file_counts
),
-- The bytes are cut into UTF-8 characters, complete or not, and each one that cannot be decoded becomes U+FFFD.
message_lines AS (
    SELECT DISTINCT topic, partition_no, msg_offset, coalesce(TRY(decode(msg_value)), array_to_string(list_transform(
        regexp_extract_all(
            hex(msg_value),
            '(C[2-F]|D.)[89AB].|(E0[AB].|ED[89].|E[1-CEF][89AB].)([89AB].)?'
            || '|(F0[9AB].|F48.|F[1-3][89AB].)([89AB].){0,2}|..'
        ),
        lambda digits: coalesce(TRY(decode(unhex(digits))), chr(65533))
    ), '')) AS line_text
    FROM action_messages
),
message_events AS (
    SELECT topic, partition_no, msg_offset,
           TRY_CAST(f[1] AS BIGINT) AS user_id, TRY_CAST(f[2] AS BIGINT) AS item_id,
           TRY_CAST(f[3] AS INTEGER) AS category_id, f[4] AS behavior, TRY_CAST(f[5] AS BIGINT) AS ts_s
    FROM (SELECT *, string_split(line_text, ',') AS f FROM message_lines)
    WHERE regexp_full_match(line_text, '(?s)([+-]?[0-9]+,){3}[^,]*,[+-]?[0-9]+(,.*)?')
      AND user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts_s BETWEEN 0 AND 9999999999
),
latest_commits AS (
    SELECT group_name, topic, partition_no,
           first(next_offset ORDER BY committed_at DESC, next_offset DESC) AS next_offset
    FROM offset_commits
    GROUP BY ALL
)
