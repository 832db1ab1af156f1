SELECT source_id, source_name, source_type, file_path, table_name, load_type, watermark_column, merge_key
FROM source_config WHERE is_active ORDER BY source_id
