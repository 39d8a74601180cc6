SELECT * FROM clean_returns
