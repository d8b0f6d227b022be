WITH v AS (
  SELECT msg_offset, value, CASE WHEN json_valid(value) THEN value END AS j FROM change_records
)
SELECT msg_offset,
       CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'dirty'
            WHEN json_extract_string(j, '$.table') = 'user_info' THEN 'dwd_user_info'
            ELSE 'dwd_other' END AS route,
       value
FROM v
