"""DataFrame-to-DataFrame transformations, independent of buckets and stored tables."""
