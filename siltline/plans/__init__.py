"""End-to-end pipelines from bucket files to published subsets, and maintenance of stored layers."""
