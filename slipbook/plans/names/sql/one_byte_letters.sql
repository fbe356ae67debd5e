-- A one-byte stand-in for each character in the names: DuckDB's levenshtein() counts bytes.
SELECT string_agg(letter, '' ORDER BY code) AS letters,
       string_agg(chr(code::INT), '' ORDER BY code) AS stand_ins
FROM (
    SELECT letter, row_number() OVER (ORDER BY letter) AS code
    FROM (
        SELECT DISTINCT unnest(string_split(lower(name || strip_accents(name)), '')) AS letter
        FROM (SELECT resumo AS name FROM condominios UNION SELECT condominio FROM controle)
    )
    WHERE letter <> ''
)
