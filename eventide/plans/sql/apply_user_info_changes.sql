WITH r AS (
  SELECT msg_offset, value,
         TRY_CAST(json_extract_string(value, '$.data.id') AS BIGINT) AS id,
         json_extract_string(value, '$.type') AS t,
         TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) AS ts,
         TRY_CAST(json_extract_string(value, '$.xid') AS BIGINT) AS xid,
         TRY_CAST(json_extract_string(value, '$.xoffset') AS BIGINT) AS xoffset
  FROM change_records
  WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_extract_string(value, '$.table') = 'user_info'
), l AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, xid DESC NULLS LAST, xoffset DESC NULLS LAST, msg_offset DESC) AS rk
  FROM r WHERE id IS NOT NULL AND t IN ('insert', 'bootstrap-insert', 'update', 'delete')
)
SELECT id, json_extract_string(value, '$.data.login_name') AS login_name, json_extract_string(value, '$.data.nick_name') AS nick_name, json_extract_string(value, '$.data.name') AS name, json_extract_string(value, '$.data.user_level') AS user_level, json_extract_string(value, '$.data.gender') AS gender, json_extract_string(value, '$.data.operate_time') AS operate_time, ts AS last_ts
FROM l WHERE rk = 1 AND t <> 'delete'
