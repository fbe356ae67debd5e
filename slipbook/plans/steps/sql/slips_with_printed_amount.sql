SELECT *,
       format('R$ {:,.2f}', if(abs(valor) % 0.02 = 0.005, trunc(valor, 2), round(valor, 2)))
           AS valor_impresso
FROM boleto
