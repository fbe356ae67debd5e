SELECT * REPLACE (strftime(datavencimento, '%d/%m/%Y') AS datavencimento,
                  strftime(datapagamento, '%d/%m/%Y') AS datapagamento)
FROM boleto
