-- DuckDB's patterns cannot look ahead, so what ends a turn is matched too and then put back.
SELECT
    site,
    trim(regexp_replace(moves, '\d+\.{3}[^\r\n]*?(\d+\.\s|\r?\n?$)', '\1', 'g'), ' ') AS WhiteMoves,
    trim(regexp_replace(moves, '\d+\.\s+[^\r\n]*?(\d+\.{3}\s|\r?\n?$)', '\1', 'g'), ' ')
        AS BlackMoves,
    len(regexp_extract_all(WhiteMoves, '\?\?'))::INT AS WhiteBlunderCount,
    len(regexp_extract_all(BlackMoves, '\?\?'))::INT AS BlackBlunderCount,
    n_double_marks::INT AS TotalBlunderCount
FROM game
WHERE contains(moves, 'eval')
