"""DuckDB reference queries for word vector loading and exact nearest-neighbour search."""

from sparrowmill.functions.text import WHITESPACE_CHARS, escaped

VECTORS_CTES = f"""
vector_fields AS (
    SELECT line_no, regexp_extract_all(line, '[^{escaped(WHITESPACE_CHARS)}]+') AS fields FROM vector_lines),
vector_rows AS (
    SELECT left(fields[1], 60) AS word, line_no,
           [try_cast(x AS FLOAT) FOR x IN fields[2:]
            IF regexp_full_match(x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(try_cast(x AS FLOAT))] AS embedding
    FROM vector_fields WHERE len(fields) = 51),
vectors AS (
    SELECT * FROM vector_rows WHERE len(embedding) = 50 AND word <> 'null_embedding'
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY line_no DESC) = 1
    UNION ALL SELECT 'null_embedding', NULL, [0::FLOAT FOR x IN range(50)])
"""

WORD_VECTORS_LOAD = f"WITH {VECTORS_CTES} SELECT * FROM vectors"

WORD_VECTOR_NEIGHBOURS = f"""
WITH {VECTORS_CTES},
directed AS (
    SELECT word, embedding::DOUBLE[] AS v FROM vectors WHERE list_max(embedding) > 0 OR list_min(embedding) < 0),
asked AS (
    SELECT query_word, unnest(['most', 'least']) AS direction
    FROM (SELECT unnest(['computer', 'car', 'god', 'baseball', 'president', 'vigüela']) AS query_word)),
cosines AS (
    SELECT asked.*, other.word, list_cosine_similarity(own.v, other.v) AS cosine
    FROM asked JOIN directed own ON own.word = query_word JOIN directed other ON other.word <> query_word)
SELECT query_word, direction,
       row_number() OVER (PARTITION BY query_word, direction
                          ORDER BY if(direction = 'most', -1, 1) * round(cosine, 9), word)::INT AS rank,
       word, cosine
FROM cosines QUALIFY rank <= 10
UNION ALL
SELECT *, 0, NULL, NULL FROM asked WHERE query_word NOT IN (SELECT word FROM directed)
"""
