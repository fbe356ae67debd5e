SELECT * EXCLUDE (baixado, excesso),
       if(baixado, round(excesso, 2), NULL)::DECIMAL(18, 2) AS difvalor,
       if(baixado,
          CASE sign(excesso)
              WHEN 1 THEN 'Pagou a mais (juros/multa)'
              WHEN -1 THEN 'Pagou a menos (desconto/parcial)'
              ELSE 'Pago exato'
          END,
          'Saldo em Aberto') AS tipodif,
       if(baixado, 'Baixado', if(situacao = 10, 'Em Aberto', 'Outro')) AS status
FROM (
    SELECT *,
           datapagamento IS NOT NULL AND valorpagamento IS NOT NULL AS baixado,
           valorpagamento - valor AS excesso
    FROM boleto
)
