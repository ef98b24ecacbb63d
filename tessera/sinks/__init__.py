"""Writers: the partitioned tile stores, interchange formats and snapshots."""
