SELECT * FROM negative_net
