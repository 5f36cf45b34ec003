SELECT date_trunc('hour', arrived_at) AS arrival_hour, partition_id, count(*) AS records,
       count(reason) AS rejected, max(record_offset) AS last_offset,
       count(*) FILTER (reason IS NULL AND arrived_at > ts + INTERVAL 24 HOUR) AS late,
       count(*) FILTER (reason IS NULL AND arrived_at < ts) AS future_dated,
       max((epoch_us(arrived_at) - epoch_us(ts)) // 1000000)
           FILTER (reason IS NULL AND arrived_at >= ts) AS max_delay_seconds
FROM topic_rows
GROUP BY ALL
