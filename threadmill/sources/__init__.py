"""Input sources: folders of compressed dumps and folders of Parquet tables."""
