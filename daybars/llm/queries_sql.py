"""DuckDB reference implementations of the corpus queries, limited to what plain SQL can express."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_SPACED = r"regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')"

EXACT_DUPLICATES = f"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER copies AS kept, text_sha256
FROM (SELECT doc_id, sha256({_SPACED}) AS text_sha256 FROM documents)
WINDOW copies AS (PARTITION BY text_sha256)
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), placed AS (
    SELECT doc_id, len(words) AS length, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM (SELECT doc_id, {_WORDS} AS words FROM lowered)
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word) OVER in_order, lead(word, 2) OVER in_order, lead(word, 3) OVER in_order
    ) AS shingle
    FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY row_number() OVER in_order <= greatest(length - 3, 1)
), uses AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM uses a JOIN uses b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, class_size
FROM (SELECT doc_id, min(reached) AS component_id, count(*) AS class_size FROM reach GROUP BY doc_id)
LEFT JOIN (SELECT DISTINCT doc_id, size FROM uses) USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""

# Match both cases explicitly, because DuckDB's (?i) also case-folds the Unicode long s and Kelvin sign.
_SECRET_NAMES = "".join(
    f"[{char}{char.upper()}]" if char.isalpha() else char
    for char in "password|passwd|secret|token|api_?key"
)

# A match's end offset is the cumulative length of the matches of its kind and the gaps that precede them.
SECRET_COUNTS = f"""
WITH shapes(kind_no, kind, pattern, min_length) AS (
    VALUES (0, 'assign', '(?:{_SECRET_NAMES})["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 8),
           (1, 'access', '(AKIA[A-Z0-9]+)', 16),
           (2, 'hex', '([0-9a-f]+)', 32)
), texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text FROM documents
), matches AS (
    SELECT row_no, kind_no, kind, min_length, generate_subscripts(wholes, 1) AS match_no, unnest(wholes) AS whole,
           unnest(regexp_extract_all(text, pattern, 1)) AS value,
           unnest(regexp_split_to_array(text, pattern)[:len(wholes)]) AS gap
    FROM (SELECT *, regexp_extract_all(text, pattern) AS wholes FROM texts, shapes)
), spans AS (
    SELECT row_no, kind_no, kind,
           sum(len(gap) + len(whole)) OVER (PARTITION BY row_no, kind_no ORDER BY match_no) AS stop,
           stop - len(whole) AS start
    FROM matches QUALIFY len(value) >= min_length
)
SELECT doc_id, count(*) FILTER (kind = 'assign') AS n_assign, count(*) FILTER (kind = 'access') AS n_access,
       count(*) FILTER (kind = 'hex') AS n_hex,
       sha256(coalesce(string_agg(kind || ':' || start || ':' || stop, ',' ORDER BY start, kind_no), '')) AS base_sha256
FROM texts LEFT JOIN spans USING (row_no) GROUP BY row_no, doc_id
"""

# Water-filling: sources reach their cap in order of size / weight. The final level is the maximum over all prefixes.
SOURCE_TARGETS = f"""
WITH sizes AS (
    SELECT doc_id, source, len({_WORDS}) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source
), levels AS (
    SELECT *, (2 * sum(source_size) OVER not_full - 0.5::DOUBLE * sum(source_size) OVER ()) / sum(weight) OVER not_full
              AS level
    FROM sources
    WINDOW not_full AS (ORDER BY source_size / weight DESC)
), targets AS (
    SELECT source, source_size, least(2 * source_size, weight * max(level) OVER ()) AS target FROM levels
)
SELECT doc_id, size, source_size, target FROM sizes JOIN targets ON sizes.source IS NOT DISTINCT FROM targets.source
"""

VERBATIM_LEAKS = f"""
SELECT DISTINCT doc_id
FROM (SELECT doc_id, lower({_SPACED}) AS text FROM documents) docs
JOIN (SELECT lower({_SPACED}) AS text FROM benchmark) items ON contains(docs.text, items.text)
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT lang, row_number() OVER () AS piece_no, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
), placed AS MATERIALIZED (
    SELECT lang, piece_no, unnest(words) AS word, unnest(range(len(words))) AS place FROM pieces
), runs AS (
    SELECT lang, word AS one, one || ' ' || lead(word) OVER in_order AS two,
           two || ' ' || lead(word, 2) OVER in_order AS three, three || ' ' || lead(word, 3) OVER in_order AS four
    FROM placed WINDOW in_order AS (PARTITION BY piece_no ORDER BY place)
), counts AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS f, string_split(phrase, ' ') AS words
    FROM (SELECT lang, unnest([one, two, three, four]) AS phrase FROM runs)
    WHERE phrase IS NOT NULL GROUP BY lang, phrase HAVING f >= 30
), inside AS (
    SELECT lang, array_to_string(words[first:last], ' ') AS phrase, max(f) AS longer
    FROM counts, range(1, 5) firsts(first), range(1, 5) lasts(last)
    WHERE first < last AND last <= len(words) AND last - first + 1 < len(words) GROUP BY ALL
), cuts AS (
    SELECT lang, phrase, f AS a, k, array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS tail
    FROM counts LEFT JOIN inside USING (lang, phrase), range(1, 4) places(k)
    WHERE k < len(words) AND 100 * coalesce(longer, 0) < 80 * f
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, heads.f AS l, tails.f AS r, (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM cuts JOIN counts heads ON (heads.lang, heads.phrase) = (cuts.lang, head)
              JOIN counts tails ON (tails.lang, tails.phrase) = (cuts.lang, tail)
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM placed GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""


def _assign_centroids_sql(number: int) -> str:
    return f"""
nearest{number} AS MATERIALIZED (
    SELECT vec_id, part, entry, sum((x - y) * (x - y))::BIGINT AS error
    FROM components JOIN codebooks{number} USING (part, place) GROUP BY vec_id, part, entry
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY error, entry) = 1
)"""


def _update_centroids_sql(number: int) -> str:
    return f"""{_assign_centroids_sql(number)},
codebooks{number + 1} AS MATERIALIZED (
    SELECT part, entry, place, coalesce(mean, y) AS y FROM codebooks{number} LEFT JOIN (
        SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM nearest{number} JOIN components USING (vec_id, part) GROUP BY ALL
    ) USING (part, entry, place)
)"""


EMBEDDING_CODES = f"""
WITH kept AS (
    FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), components AS MATERIALIZED (
    SELECT vec_id, place // width AS part, place, floor(1024 * value::DOUBLE)::BIGINT AS x
    FROM (
        SELECT vec_id, len(embedding) // 4 AS width, unnest(embedding) AS value, unnest(range(len(embedding))) AS place
        FROM kept
    )
), codebooks0 AS (
    SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x AS y FROM components QUALIFY entry < 256
), {",".join(map(_update_centroids_sql, range(4)))}, {_assign_centroids_sql(4)}
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(y, ',' ORDER BY part, entry, place)) FROM codebooks4) AS codebooks_sha256
FROM kept JOIN (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(error)::BIGINT AS error
    FROM nearest4 GROUP BY vec_id
) USING (vec_id)
"""
