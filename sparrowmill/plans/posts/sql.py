"""Brute-force DuckDB SQL reference queries that compare each forum post with every post and label."""

from sparrowmill.functions.text import WHITESPACE_CHARS

WHITESPACE_SQL = (
    "(" + " || ".join(f"chr({ord(char)})" for char in WHITESPACE_CHARS) + ")"
)


def lower_sql(text: str) -> str:
    """Build SQL that lowercases with full Unicode case mapping; DuckDB's lower() drops the dot of a dotted capital I."""
    return f"lower(replace({text}, 'İ', 'i' || chr(775)))"


TFIDF_CTES = rf"""
rests AS (
    SELECT post_id, coalesce(substr(text, nullif(strpos(text, chr(10) || chr(10)), 0) + 2), '') AS rest,
           string_split(trim(rest, {WHITESPACE_SQL}), chr(10)) AS lines
    FROM forum_posts),
ruled AS (
    SELECT *, list_max([i FOR i IN range(2, len(lines) + 1) IF trim(trim(lines[i], {WHITESPACE_SQL}), '-') = '']) AS rule
    FROM rests),
bodies AS (
    SELECT post_id, coalesce(array_to_string([
        line FOR line IN CASE WHEN rule IS NULL THEN string_split(rest, chr(10)) ELSE lines[:rule - 1] END
        IF NOT regexp_matches(line, 'writes in|(writes|wrote|says|said):|^(In article|Quoted from|[|>])')
    ], chr(10)), '') AS body
    FROM ruled),
counts AS (
    SELECT post_id, term, count(*) AS times
    FROM (SELECT post_id, unnest(regexp_extract_all({lower_sql("body")}, '[\pL\pN_]{{2,}}')) AS term FROM bodies)
    WHERE term NOT IN ('the', 'and', 'of', 'to', 'in', 'is', 'it', 'that', 'for', 'with', 'on', 'was')
    GROUP BY ALL),
train AS (SELECT post_id, label, label_name FROM forum_posts WHERE split = 'train'),
test AS (SELECT post_id, label FROM forum_posts WHERE split = 'test'),
vocabulary AS (
    SELECT term, count(*) AS doc_freq, sum(times)::BIGINT AS occurrences,
           ln((1 + (SELECT count(*) FROM train)) / (1 + count(*))) + 1 AS idf
    FROM counts JOIN train USING (post_id) GROUP BY term),
weights AS (
    SELECT post_id, term, times * idf / sqrt(sum((times * idf) ** 2) OVER (PARTITION BY post_id)) AS weight
    FROM counts JOIN vocabulary USING (term)),
train_weights AS (SELECT * FROM weights JOIN train USING (post_id)),
cosines AS (
    SELECT asking.post_id, other.post_id AS neighbour_id, sum(asking.weight * other.weight) AS similarity
    FROM weights asking JOIN train_weights other USING (term) GROUP BY ALL)
"""

POST_BODIES = f"WITH {TFIDF_CTES} SELECT * FROM bodies"

POST_CLASS_BALANCE = """
SELECT split, label, min(label_name) AS label_name, count(*) AS posts,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY split) AS pct,
       100 * count(*) / max(count(*)) OVER (PARTITION BY split) AS pct_of_largest,
       row_number() OVER (PARTITION BY split ORDER BY count(*) DESC, label)::INT AS rank
FROM forum_posts GROUP BY split, label
"""

POST_VOCABULARY = f"""
WITH {TFIDF_CTES}
SELECT vocabulary.*, 200 * doc_freq BETWEEN n AND 190 * n AS within_limits
FROM vocabulary, (SELECT count(*) AS n FROM train)
"""

POST_TFIDF_WEIGHTS = f"WITH {TFIDF_CTES} SELECT * FROM weights"

SIMILAR_POSTS = f"""
WITH {TFIDF_CTES}
SELECT own.post_id,
       row_number() OVER (PARTITION BY own.post_id ORDER BY round(similarity, 9) DESC, neighbour_id)::INT AS rank,
       neighbour_id, similarity, other.label_name AS neighbour_label_name, own.label = other.label AS same_label
FROM cosines JOIN train own USING (post_id) JOIN train other ON other.post_id = neighbour_id
WHERE own.post_id <> neighbour_id QUALIFY rank <= 5
"""

SIMILAR_TERMS = f"""
WITH {TFIDF_CTES},
asked AS (SELECT unnest(['computer', 'car', 'god', 'baseball', 'president', 'the']) AS query_word),
units AS (SELECT post_id, term, weight / sqrt(sum(weight ** 2) OVER (PARTITION BY term)) AS x FROM train_weights),
pairs AS (
    SELECT query_word, other.term, sum(own.x * other.x) AS similarity
    FROM asked JOIN units own ON own.term = query_word JOIN units other USING (post_id)
    WHERE other.term <> query_word GROUP BY ALL),
closest AS (
    SELECT *, row_number() OVER (PARTITION BY query_word ORDER BY round(similarity, 9) DESC, term) AS rank
    FROM pairs QUALIFY rank <= 5)
SELECT query_word, coalesce(rank, 0)::INT AS rank, term, similarity,
       query_word IN (SELECT term FROM vocabulary) AS known
FROM asked LEFT JOIN closest USING (query_word)
"""

NEAREST_NEIGHBOUR_CTES = """
nearest AS (
    SELECT post_id, label, neighbour_id, coalesce(cosines.similarity, 0) AS similarity, predicted_label,
           row_number() OVER (
               PARTITION BY post_id ORDER BY round(coalesce(cosines.similarity, 0), 9) DESC, neighbour_id) AS place
    FROM (SELECT test.*, train.post_id AS neighbour_id, train.label AS predicted_label FROM test, train)
    LEFT JOIN cosines USING (post_id, neighbour_id) QUALIFY place <= 20)
"""

BAYES_CTES = """
candidates AS (SELECT label, count(*) / (SELECT count(*) FROM train) AS prior FROM train GROUP BY label),
masses AS (
    SELECT label, prior, term, coalesce(sum(weight), 0) AS own
    FROM (SELECT label, prior, term FROM candidates, vocabulary) LEFT JOIN train_weights USING (label, term)
    GROUP BY ALL),
chances AS (
    SELECT label AS candidate, term, ln((own + 1) / sum(own + 1) OVER (PARTITION BY label)) AS in_own,
           ln((others + 1) / sum(others + 1) OVER (PARTITION BY label)) AS in_others
    FROM (SELECT *, sum(own) OVER (PARTITION BY term) - own AS others FROM masses)),
fits AS (
    SELECT post_id, label, candidate, ln(prior) + coalesce(sum(weight * in_own), 0) AS own_fit,
           coalesce(sum(weight * in_others), 0) AS others_fit
    FROM (SELECT test.*, candidates.label AS candidate, prior FROM test, candidates)
    LEFT JOIN (SELECT * FROM weights JOIN chances USING (term)) USING (post_id, candidate)
    GROUP BY post_id, label, candidate, prior),
bayes AS (
    SELECT post_id, label, min(candidate) FILTER (own_fit >= best - 1e-9) AS multinomial_label,
           min(candidate) FILTER (others_fit <= worst + 1e-9) AS complement_label
    FROM (SELECT *, max(own_fit) OVER post AS best, min(others_fit) OVER post AS worst
          FROM fits WINDOW post AS (PARTITION BY post_id))
    GROUP BY ALL)
"""


def macro_f1_sql(group_by: str) -> str:
    """Build SQL for macro F1 per ``group_by`` from a ``predictions`` table with label and predicted columns."""
    return f"""
    SELECT {group_by}, avg(f1) AS macro_f1 FROM (
        SELECT {group_by}, 2 * count(*) FILTER (label = topic AND predicted = topic)
                     / (count(*) FILTER (label = topic) + count(*) FILTER (predicted = topic)) AS f1
        FROM (SELECT *, unnest(list_distinct([label, predicted])) AS topic FROM predictions) GROUP BY {group_by}, topic)
    GROUP BY {group_by}"""


POST_NEAREST_LABEL = f"WITH {TFIDF_CTES}, {NEAREST_NEIGHBOUR_CTES} SELECT * EXCLUDE (place) FROM nearest WHERE place = 1"

POST_BAYES_PREDICTIONS = f"WITH {TFIDF_CTES}, {BAYES_CTES} SELECT * FROM bayes"

POST_KNN_SWEEP = f"""
WITH {TFIDF_CTES}, {NEAREST_NEIGHBOUR_CTES},
voters AS (SELECT *, round(1 - similarity, 9) AS distance, unnest(range(place, 21))::INT AS k FROM nearest),
votes AS (
    SELECT *, 'uniform' AS weighting, 1 AS vote FROM voters
    UNION ALL
    SELECT *, 'distance', if(min(distance) OVER (PARTITION BY post_id, k) = 0, (distance = 0)::INT, 1 / distance)
    FROM voters),
tallies AS (SELECT post_id, label, k, weighting, predicted_label, sum(vote) AS tally FROM votes GROUP BY ALL),
predictions AS (
    SELECT k, weighting, post_id, label, min(predicted_label) AS predicted
    FROM (SELECT * FROM tallies QUALIFY tally >= max(tally) OVER (PARTITION BY post_id, k, weighting) - 1e-9)
    GROUP BY ALL)
{macro_f1_sql("k, weighting")}
"""

POST_CLASSIFIER_REPORT = f"""
WITH {TFIDF_CTES}, {NEAREST_NEIGHBOUR_CTES}, {BAYES_CTES},
predictions AS (
    SELECT 'nearest' AS model, label, predicted_label AS predicted FROM nearest WHERE place = 1
    UNION ALL SELECT 'multinomial', label, multinomial_label FROM bayes
    UNION ALL SELECT 'complement', label, complement_label FROM bayes)
SELECT *, row_number() OVER (ORDER BY round(macro_f1, 12) DESC, model)::INT AS rank
FROM (SELECT model, count(*) AS test_posts, avg((label = predicted)::INT) AS accuracy FROM predictions GROUP BY ALL)
JOIN ({macro_f1_sql("model")}) USING (model)
"""
