SELECT file_name, line_no, line_text,
       CASE WHEN len(n) < 5 THEN 'too_few_fields'
            WHEN TRY_CAST(n[1] AS BIGINT) IS NULL THEN 'bad_user_id'
            WHEN TRY_CAST(n[2] AS BIGINT) IS NULL THEN 'bad_item_id'
            WHEN TRY_CAST(n[3] AS INTEGER) IS NULL THEN 'bad_category_id'
            WHEN coalesce(TRY_CAST(n[5] AS BIGINT), -1) NOT BETWEEN 0 AND 9999999999 THEN 'bad_ts_s'
       END AS reason
FROM (
    SELECT *, list_transform(string_split(line_text, ','), lambda f: if(regexp_full_match(f, '[+-]?[0-9]+'), f, NULL))
           AS n
    FROM action_lines
)
WHERE reason IS NOT NULL
