SELECT 'customers' AS table_name, (SELECT count(*) FROM conf_c) AS rows_read, (SELECT count(*) FROM loaded_c) AS rows_loaded,
       (SELECT count(*) FROM conf_c) - (SELECT coalesce(sum(records), 0) FROM loaded_c) AS rows_quarantined, 0 AS undated
UNION ALL
SELECT 'branches', (SELECT count(*) FROM conf_b), (SELECT count(*) FROM loaded_b),
       (SELECT count(*) FROM conf_b) - (SELECT coalesce(sum(records), 0) FROM loaded_b), 0
UNION ALL
SELECT 'transactions', (SELECT count(*) FROM conf_t), (SELECT count(*) FROM loaded_t),
       (SELECT count(*) FROM conf_t) - (SELECT coalesce(sum(records), 0) FROM loaded_t),
       (SELECT count(*) FROM loaded_t WHERE timeid IS NULL)
