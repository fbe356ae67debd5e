-- The units whose open slips add up to more than zero.
SELECT idcond, numloja, count(*) AS boletos, sum(valor) AS valor
FROM ${ledger} l
WHERE aberto
GROUP BY idcond, numloja
HAVING sum(l.valor) > 0
