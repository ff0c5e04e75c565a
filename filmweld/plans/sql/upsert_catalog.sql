SELECT * FROM edited_catalog
