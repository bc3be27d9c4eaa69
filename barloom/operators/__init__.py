"""DataFrame-to-DataFrame building blocks: ordered series, as-of joins, indicators and resampling."""
