SELECT * FROM merged_catalog
