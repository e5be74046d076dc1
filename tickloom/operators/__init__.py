"""Quote pipeline DataFrame transformations: lines, packets, quotes, bars, curves and snapshots."""
