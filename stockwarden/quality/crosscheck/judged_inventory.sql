SELECT * EXCLUDE (feed) FROM {judged_stock_feeds} WHERE feed = 'daily'
