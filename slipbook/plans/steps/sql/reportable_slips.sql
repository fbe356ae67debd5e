SELECT * FROM boleto WHERE situacao NOT IN (20, 30)
