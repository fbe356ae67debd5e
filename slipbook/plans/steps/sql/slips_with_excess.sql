SELECT *, round(valorpagamento - valor, 2)::DECIMAL(18, 2) AS diferenca FROM boleto
