SELECT relationship, missing_id, upper(trim(missing_id, ' ')) AS suggested_id, count(*) AS orphan_records
FROM orphan_row_listing
SEMI JOIN source_keys ON table_name = split_part(relationship, ' → ', 2) AND key_value = upper(trim(missing_id, ' '))
GROUP BY ALL
