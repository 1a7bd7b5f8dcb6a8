SELECT * FROM batchwise_mart
