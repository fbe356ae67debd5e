SELECT * REPLACE (coalesce(valor, 0)::DECIMAL(38, 4) AS valor,
                  coalesce(valorpagamento, 0)::DECIMAL(38, 4) AS valorpagamento)
FROM boleto
