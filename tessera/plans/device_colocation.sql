-- Device pairs sharing store slots, zero id left out.
WITH s AS (SELECT DISTINCT geo_hash, year, month, day, hour, device_id FROM hourly_positions WHERE device_id <> '00000000-0000-0000-0000-000000000000')
SELECT a.device_id AS device_a, b.device_id AS device_b, count(*) AS shared_slots, count(DISTINCT (a.year, a.month, a.day, a.hour)) AS shared_hours
FROM s a JOIN s b USING (geo_hash, year, month, day, hour) WHERE a.device_id < b.device_id GROUP BY ALL
