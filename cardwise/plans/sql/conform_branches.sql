SELECT * FROM conf_b
