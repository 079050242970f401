SELECT * FROM history_items
