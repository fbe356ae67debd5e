SELECT * FROM boleto WHERE situacao = 10 AND datapagamento IS NULL
