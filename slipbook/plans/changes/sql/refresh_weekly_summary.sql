WITH runs AS (
    SELECT run
    FROM generate_series(TIMESTAMP '2026-03-02 06:00', TIMESTAMP '2026-05-11 06:00', INTERVAL 7 DAY)
        runs(run)
), latest AS (
    SELECT *
    FROM runs
    JOIN boleto_alteracoes ON recebido_em < run
    QUALIFY row_number() OVER (PARTITION BY run, nossonumcnab ORDER BY seq DESC) = 1
), slips AS (
    SELECT * FROM (SELECT * FROM runs, boleto) ANTI JOIN latest USING (run, nossonumcnab)
    UNION ALL BY NAME
    SELECT * FROM latest WHERE operacao <> 'D'
)
SELECT run::DATE AS semana, condominio,
       count(*) FILTER (aberto) AS boletos_em_aberto,
       count(DISTINCT unidade) FILTER (aberto) AS unidades_inadimplentes,
       coalesce(sum(valor) FILTER (aberto), 0) AS valor_total_em_aberto,
       coalesce(sum(valorpagamento) FILTER (datapagamento IS NOT NULL), 0) AS valor_total_pago
FROM (SELECT *, situacao = 10 AND datapagamento IS NULL AS aberto FROM slips)
JOIN ${named_lines} USING (nossonumcnab)
WHERE situacao NOT IN (20, 30) AND condominio IN ${entries}
GROUP BY 1, 2
