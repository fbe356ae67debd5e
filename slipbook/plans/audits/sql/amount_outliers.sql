WITH slips AS (
    SELECT * FROM ${ledger} WHERE valor IS NOT NULL
), medians AS (
    SELECT idcond, numloja, list(valor ORDER BY valor)[(count(*) + 1) // 2] AS mediana
    FROM slips
    GROUP BY idcond, numloja
    HAVING count(*) >= 5
)
SELECT idcond, numloja, nossonumcnab, datavencimento, valor, mediana,
       if(valor > mediana, 'alto', 'baixo') AS tipo
FROM slips
JOIN medians USING (idcond, numloja)
WHERE mediana > 0 AND (valor > 5 * mediana OR 5 * valor < mediana)
