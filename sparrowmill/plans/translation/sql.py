"""DuckDB reference queries for preprocessing the parallel corpus."""

from sparrowmill.plans.posts.sql import WHITESPACE_SQL, lower_sql
from sparrowmill.plans.vectors.sql import VECTORS_CTES

WORD_INDEX_CTES = f"""
pairs AS (
    SELECT line_no, fields[1] AS source_text, fields[2] AS target_text
    FROM (SELECT line_no, string_split(rtrim(line, {WHITESPACE_SQL}), chr(9)) AS fields FROM pair_lines)
    WHERE len(fields) = 2),
sentences AS (
    SELECT line_no, 'source' AS side, regexp_extract_all({lower_sql("source_text")}, '([^ [:punct:]]|'')+') AS words
    FROM pairs
    UNION ALL
    SELECT line_no, 'target', regexp_extract_all({lower_sql("target_text")}, '([^ ¿[:punct:]]|[''<>])+') FROM pairs),
marked AS (
    SELECT line_no, side, CASE side WHEN 'target' THEN words || ['<eos>'] ELSE words END AS words FROM sentences
    UNION ALL SELECT NULL, 'target', ['<sos>', '<eos>']),
tokens AS (
    SELECT side, word, row_number() OVER (ORDER BY line_no NULLS FIRST, place) AS appearance
    FROM (SELECT line_no, side, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM marked)),
limits AS (
    SELECT side, 4 * count(DISTINCT word) // 5 AS cut
    FROM (SELECT side, unnest(words) AS word FROM sentences) GROUP BY side),
word_index AS (
    SELECT side, word, count(*) AS occurrences,
           row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, min(appearance))::INT AS word_id,
           word_id < coalesce(cut, 0) AS kept
    FROM tokens LEFT JOIN limits USING (side) GROUP BY side, word, cut)
"""

SENTENCE_PAIRS_LOAD = f"WITH {WORD_INDEX_CTES} SELECT * FROM pairs"

TRANSLATION_VOCABULARY = f"WITH {WORD_INDEX_CTES} SELECT * FROM word_index"

TRANSLATION_EMBEDDING_MATRIX = f"""
WITH {WORD_INDEX_CTES}, {VECTORS_CTES}
SELECT word_id, word, coalesce(embedding, [0::FLOAT FOR x IN range(50)]) AS embedding,
       embedding IS NOT NULL AS found
FROM (SELECT word_id, word FROM word_index WHERE side = 'source' AND kept UNION ALL SELECT 0, NULL)
LEFT JOIN vectors USING (word)
"""

TRANSLATION_TRAINING_SEQUENCES = f"""
WITH {WORD_INDEX_CTES},
versions AS (
    SELECT line_no, side, 'read' AS version, words FROM sentences WHERE side = 'source'
    UNION ALL SELECT line_no, side, 'given', ['<sos>'] || words FROM sentences WHERE side = 'target'
    UNION ALL SELECT line_no, side, 'wanted', words || ['<eos>'] FROM sentences WHERE side = 'target'),
ids AS (
    SELECT line_no, version, place, word_id
    FROM (SELECT *, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM versions)
    JOIN word_index USING (side, word) WHERE kept),
coded AS (
    SELECT line_no, coalesce(list(word_id ORDER BY place) FILTER (version = 'read'), []) AS source,
           coalesce(list(word_id ORDER BY place) FILTER (version = 'given'), []) AS given,
           coalesce(list(word_id ORDER BY place) FILTER (version = 'wanted'), []) AS wanted
    FROM pairs LEFT JOIN ids USING (line_no) GROUP BY line_no),
sizes AS (SELECT count(*) AS n, max(len(source)) AS longest_source, max(len(wanted)) AS longest FROM coded)
SELECT line_no, if(row_number() OVER (ORDER BY line_no) <= 4 * n // 5, 'train', 'validation') AS split,
       [0 FOR x IN range(longest_source - len(source))] || source AS encoder_ids,
       list_resize(given[greatest(len(given) - longest, 0) + 1:], longest, 0) AS decoder_input_ids,
       list_resize(wanted, longest, 0) AS decoder_target_ids
FROM coded, sizes
"""
