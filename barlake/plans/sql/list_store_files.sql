SELECT path, length FROM store_listing WHERE ends_with(path, '.parquet')
