"""DataFrame -> DataFrame building blocks: proximity joins, tracks, components, sampling."""
