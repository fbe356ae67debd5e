SELECT * FROM boleto WHERE if(datapagamento IS NULL, situacao = 10, valorpagamento IS NOT NULL)
