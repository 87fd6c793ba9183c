-- Per instance: peak vCPU, peak I/O throughput, peak PGA and memory settings.
WITH parts AS (
  SELECT dbid, instance_number, vcpu AS pv, NULL::DOUBLE AS pio, NULL::DOUBLE AS pga,
         NULL::BIGINT AS sga_b, NULL::BIGINT AS pga_b FROM vcpu_usage
  UNION ALL SELECT dbid, instance_number, NULL, total_bytes_per_sec, NULL, NULL, NULL FROM io_throughput
  UNION ALL SELECT dbid, instance_number, NULL, NULL, max_pga_mib, NULL, NULL FROM peak_pga
  UNION ALL SELECT dbid, instance_number, NULL, NULL, NULL, max_sga_bytes, max_pga_bytes FROM memory_settings
)
SELECT dbid, instance_number, max(pv) AS peak_vcpu, max(pio) AS peak_io_bytes_per_sec,
       max(pga) AS max_pga_mib, max(sga_b) AS max_sga_bytes, max(pga_b) AS max_pga_bytes
FROM parts GROUP BY ALL
