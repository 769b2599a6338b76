"""DuckDB reference queries for the corpus analyses that have a SQL equivalent. Input tables must have unique ids."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _word_ngrams_sql(text: str, length: int) -> str:
    """Build SQL for each word, its 1-based position (``place``) and the n-gram (``run``) starting at it.

    Each n-gram has up to ``length`` words.
    """
    return f"""
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING) AS run
    FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM (SELECT doc_id, {_WORDS_SQL.format(text)} AS words FROM documents))"""


NEAR_DUPLICATES = f"""
WITH RECURSIVE
shingles AS (
    SELECT DISTINCT doc_id, run FROM ({_word_ngrams_sql(_LOWERCASE_TEXT_SQL, 5)}) WHERE place <= greatest(n_words - 4, 1)),
sizes AS (SELECT doc_id, count(run) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.run = b.run AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5"""

# The size per unit of weight is the maximum obtained by capping each prefix of the sources, ordered by size / weight.
SOURCE_MIX = f"""
WITH sized AS (SELECT doc_id, source, len({_WORDS_SQL.format("text")}) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source),
levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER filled - source_size))
           / (sum(weight) OVER () - sum(weight) OVER filled + weight) AS level
    FROM sources WINDOW filled AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)),
planned AS (
    SELECT *, least(3 * source_size, weight * level) AS target, coalesce(target / nullif(source_size, 0), 0) AS rate
    FROM sources, (SELECT max(level) AS level FROM levels))
SELECT doc_id, size, source_size, target,
       size * (floor(rate)::BIGINT + (('0x' || md5('0:' || doc_id)[:8])::BIGINT / 2 ** 32 < rate % 1)::INT) AS taken
FROM sized JOIN planned ON sized.source IS NOT DISTINCT FROM planned.source"""

REPEATED_PASSAGES = f"""
WITH windows AS (
    SELECT doc_id, place, word,
           place + 19 <= n_words AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
    FROM ({_word_ngrams_sql("text", 20)})),
words AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM windows)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN words USING (doc_id) GROUP BY doc_id"""
