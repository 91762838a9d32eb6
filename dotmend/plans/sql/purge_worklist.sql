SELECT * FROM items WHERE status <> 4
