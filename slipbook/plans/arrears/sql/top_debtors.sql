SELECT idcond,
       (row_number() OVER (PARTITION BY idcond ORDER BY valor DESC, numloja))::INT AS posicao,
       numloja, boletos, valor,
       valor::DOUBLE / (sum(valor) OVER (PARTITION BY idcond))::DOUBLE AS participacao
FROM ${debtors}
QUALIFY posicao <= 5
