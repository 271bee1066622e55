"""The three storage layers of a dataset: RAW, STAGING and CURATED."""
