-- The store unchanged, row for row.
SELECT geo_hash, year, month, day, hour, device_id, utc_timestamp, latitude, longitude, tile_prefix FROM hourly_positions
