"""Column-level building blocks: message codecs, time bounds, extremes and ordering."""
