"""tessera: location-signal analytics on Spark DataFrames.

Signals (device positions with a time) are validated, assigned to geohash
tiles and UTC hours, stored as partitioned Parquet, and scored against
points of interest (POIs) with a tile-keyed distance join.

Layout:
  functions/  column expressions (geohash, distance, time labels, validity)
  sources/    readers for the signal formats and the tile store
  sinks/      writers for the tile store, interchange formats and snapshots
  operators/  DataFrame -> DataFrame building blocks (radius join, tracks, ...)
  plans/      whole queries over a folder of input tables
  streaming/  Structured Streaming jobs over the device feed
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
