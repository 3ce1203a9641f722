SELECT * EXCLUDE (batch_id) FROM incremental_silver_merge
