-- Agreed rates, or else 2% and 1% a month, worked out in whole numbers and rounded half up.
WITH terms AS (
    FROM encargos WHERE vigente_desde IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY idcond, vigente_desde ORDER BY termo DESC) = 1
),
overdue AS (
    SELECT slip.*, taxa_multa IS NULL OR taxa_juros IS NULL AS lacks_rate,
           (valor * 10000)::HUGEINT * (coalesce(taxa_multa, 0.02) * 10000)::HUGEINT AS fine,
           (valor * 10000)::HUGEINT * (coalesce(taxa_juros, 0.01) * 10000)::HUGEINT AS monthly,
           if(datavencimento >= DATE '2000-01-01', DATE '2026-03-02' - datavencimento, 0) AS days
    FROM ${ledger} slip
    ASOF LEFT JOIN terms ON slip.idcond = terms.idcond AND datavencimento >= vigente_desde
    WHERE aberto AND valor > 0 AND datavencimento < DATE '2026-03-02'
)
SELECT idcond, numloja,
       count(*) AS boletos,
       count(*) FILTER (days = 0) AS a_conferir,
       count(*) FILTER (lacks_rate) AS sem_acordo,
       sum(valor) AS principal,
       (sum((fine + 500000) // 1000000) * 0.01)::DECIMAL(38, 4) AS multa,
       (sum((monthly * days + 15000000) // 30000000) * 0.01)::DECIMAL(38, 4) AS juros,
       principal + multa + juros AS total
FROM overdue
GROUP BY idcond, numloja
