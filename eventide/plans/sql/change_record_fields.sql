SELECT msg_offset,
       json_extract_string(value, '$.table') AS source_table,
       json_extract_string(value, '$.type') AS op_type,
       TRY_CAST(json_extract_string(value, '$.ts') AS BIGINT) AS ts_sec,
       json_extract_string(value, '$.data.id') AS row_id,
       CASE WHEN json_type(value, '$.old') = 'OBJECT' THEN array_to_string(list_sort(json_keys(value, '$.old')), ',') END AS changed
FROM change_records WHERE json_valid(value) AND json_type(value) = 'OBJECT'
