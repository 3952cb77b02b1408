"""Independent DuckDB reference implementations of the corpus queries expressible in SQL."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

JACCARD_COMPONENTS = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, {_WORDS.format(text=_ASCII_LOWER)} AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word,
    unnest(range(len(words))) AS place FROM worded),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER onwards, lead(word, 2) OVER onwards) AS shingle
    FROM placed WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place < greatest(n - 2, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id),
overlap AS (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (SELECT a, b FROM overlap JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.n + y.n - common)),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

# The quality ledger's base metrics and the pass/fail result under the base policy.
BASE_QUALITY = rf"""
WITH worded AS MATERIALIZED (
    SELECT row_number() OVER () AS entry, doc_id, coalesce(text, '') AS text,
        {_WORDS.format(text="text")} AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
placed AS (SELECT entry, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
windows AS (
    SELECT entry, place,
        word || ' ' || lead(word) OVER onwards || ' ' || lead(word, 2) OVER onwards AS words
    FROM placed WINDOW onwards AS (PARTITION BY entry ORDER BY place) QUALIFY words IS NOT NULL),
repeated AS (SELECT entry, place FROM windows
    QUALIFY count(*) OVER (PARTITION BY entry, words) > 1),
covered AS (SELECT entry, count(DISTINCT place + step) AS n
    FROM repeated, range(3) steps(step) GROUP BY entry)
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM worded LEFT JOIN covered USING (entry)
"""

TOP_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        unnest(string_split_regex({_ASCII_LOWER}, '[.,;:!?\x0A-\x0D]')) AS piece FROM documents),
worded AS (SELECT row_number() OVER () AS entry, lang,
    regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
placed AS (
    SELECT entry, lang, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
onwards AS (SELECT lang, list(word) OVER (PARTITION BY entry ORDER BY place
    ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS words FROM placed),
counts AS MATERIALIZED (
    SELECT lang, array_to_string(words[:size], ' ') AS phrase, size, count(*) AS f
    FROM onwards, range(1, 6) sizes(size) WHERE size <= len(words) GROUP BY ALL HAVING f >= 100),
kept AS (
    SELECT *, string_split(phrase, ' ') AS words FROM counts c WHERE size > 1 AND NOT EXISTS (
        FROM counts longer WHERE longer.lang = c.lang AND longer.size > c.size AND longer.f >= c.f
            AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))),
cuts AS (
    SELECT kept.lang, kept.phrase, kept.f AS a, x.f AS l, y.f AS r, n,
        (1000::HUGEINT * kept.f * n // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM kept JOIN range(1, 5) places(k) ON k < kept.size
    JOIN (SELECT lang, count(*) AS n FROM placed GROUP BY lang) USING (lang)
    JOIN counts x ON x.lang = kept.lang AND x.phrase = array_to_string(words[:k], ' ')
    JOIN counts y ON y.lang = kept.lang AND y.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY kept.lang, kept.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM cuts QUALIFY rank <= 2000
"""
