-- The central repository after merging every export twice: one row per counter key.
WITH s AS (SELECT DISTINCT * FROM stat_values)
SELECT dbid, instance_number, snap_id, stat_class, stat_id, stat_name, value FROM s
