SELECT * FROM conf_c
