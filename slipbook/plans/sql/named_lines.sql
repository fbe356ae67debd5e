-- Account lines with their condominium's name, multiplied by the repeats in both registers.
SELECT nossonumcnab, idcond, resumo AS condominio, numloja AS unidade
FROM contas
JOIN condominios USING (idcond)
JOIN lojas USING (idcond, numloja)
