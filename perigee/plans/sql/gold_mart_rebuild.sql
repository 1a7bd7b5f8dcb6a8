SELECT * FROM complete_mart
