SELECT * FROM {typed_stock_feeds} WHERE feed = 'daily'
