-- The active names of the control list.
SELECT DISTINCT condominio AS entrada
FROM controle
WHERE ativo AND trim(condominio, ' ') <> ''
