SELECT shards, shard, sum(sent)::BIGINT AS records, max(sent) AS peak_records,
       coalesce(max(size), 0)::BIGINT AS peak_bytes
FROM (SELECT shards,
             floor(('0x' || md5(partition_key)[:8])::BIGINT / 2 ^ 32 * shards)::INT AS shard,
             date_trunc('minute', recibido), count(*) AS sent, sum(strlen(data)) AS size
      FROM (SELECT *, unnest([1, 2, 4, 8, 16]) AS shards FROM messages)
      WHERE partition_key IS NOT NULL
      GROUP BY ALL)
GROUP BY ALL
