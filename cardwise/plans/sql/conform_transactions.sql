SELECT * FROM conf_t
