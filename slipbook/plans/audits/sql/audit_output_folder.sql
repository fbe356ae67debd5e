SELECT dia, arquivo,
       count(arquivo) OVER (PARTITION BY dia) AS total,
       if(arquivo IS NULL, 'sem_relatorios', 'validacao_ok') AS status
FROM (SELECT day::DATE AS dia
      FROM generate_series(DATE '2026-01-01', DATE '2026-03-02', INTERVAL 1 DAY) days(day))
LEFT JOIN arquivos_saida
       ON contains(arquivo, strftime(dia, '%Y%m%d'))
      AND ends_with(arquivo, '.xlsx')
      AND NOT starts_with(arquivo, '.')
