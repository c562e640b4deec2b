"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is a complete query over the tables registered as views under
their own names, with the same parameters as the bundled query functions.
Tests run these in DuckDB and compare with the Spark results.
"""

from __future__ import annotations

MAX_COUNT = 5
TOP_K = 100
TRIALS = 51
MIN_COUNT = 5

# Shared steps: stop words, clean rows, tokens, comment vectors (25 values).
_CLEAN_TOKENS = """
stop AS MATERIALIZED (
  SELECT DISTINCT lower(trim(word, E' \\t\\n\\r\\f' || chr(11))) AS w FROM stop_words WHERE trim(word, E' \\t\\n\\r\\f' || chr(11)) <> ''),
clean AS MATERIALIZED (
  SELECT row_number() OVER () AS rid, * FROM comment_log
  WHERE author IS NOT NULL AND author <> '[deleted]' AND body IS NOT NULL AND body <> '[deleted]'),
toks AS MATERIALIZED (
  SELECT rid, list_filter(regexp_split_to_array(lower(body), '[^a-z0-9]+'), lambda x: length(x) >= 4) AS tokens
  FROM clean),
pos AS MATERIALIZED (
  SELECT rid, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS p FROM toks),
kept AS MATERIALIZED (
  SELECT rid, word, p FROM pos WHERE word NOT IN (SELECT w FROM stop))
"""

_COMMENT_VECTORS = _CLEAN_TOKENS + """,
ntok AS MATERIALIZED (
  SELECT c.rid, count(k.word) AS n_tokens, count(wv.word) AS n_known,
         count(CASE WHEN list_max(list_transform(wv.vector, lambda x: abs(x))) > 0 THEN 1 END) AS n_nonzero
  FROM clean c LEFT JOIN kept k ON k.rid = c.rid LEFT JOIN word_vectors wv ON wv.word = k.word
  GROUP BY c.rid),
comp AS MATERIALIZED (
  SELECT k.rid, r.i, sum(CAST(wv.vector[r.i] AS DOUBLE)) AS s
  FROM kept k JOIN word_vectors wv ON wv.word = k.word CROSS JOIN range(1, 26) r(i)
  GROUP BY k.rid, r.i),
cvec AS MATERIALIZED (
  SELECT c.rid, c.author, c.subreddit, r.i,
         CASE WHEN n.n_tokens > 0 THEN coalesce(comp.s, 0.0) / n.n_tokens ELSE 0.0 END AS x,
         n.n_tokens, n.n_known, n.n_nonzero
  FROM clean c JOIN ntok n ON n.rid = c.rid CROSS JOIN range(1, 26) r(i)
  LEFT JOIN comp ON comp.rid = c.rid AND comp.i = r.i)
"""

_PROFILES = _COMMENT_VECTORS + """,
cprof AS MATERIALIZED (
  SELECT subreddit AS community, list(v ORDER BY i) AS vector, max(n) AS n_comments,
         max(nz) AS n_nonzero
  FROM (SELECT subreddit, i, sum(x) AS v, count(*) AS n, sum(n_nonzero) AS nz
        FROM cvec WHERE subreddit IS NOT NULL GROUP BY subreddit, i)
  GROUP BY subreddit),
aprof AS MATERIALIZED (
  SELECT author, list(v ORDER BY i) AS vector, max(n) AS n_comments, max(nz) AS n_nonzero
  FROM (SELECT author, i, sum(x) AS v, count(*) AS n, sum(n_nonzero) AS nz
        FROM cvec GROUP BY author, i)
  GROUP BY author)
"""

_CANDIDATES = _PROFILES + f""",
activity AS MATERIALIZED (
  SELECT subreddit AS community, count(*) AS n FROM comment_log
  WHERE subreddit IS NOT NULL GROUP BY subreddit),
cand AS MATERIALIZED (
  SELECT p.community, p.vector FROM cprof p JOIN activity a ON a.community = p.community
  WHERE a.n > {MAX_COUNT} AND list_max(list_transform(p.vector, lambda x: abs(x))) > 0)
"""


def _cosine(a: str, b: str) -> str:
    return (f"list_dot_product({a}, {b}) / (sqrt(list_dot_product({a}, {a})) * "
            f"sqrt(list_dot_product({b}, {b})))")


CLEAN_COMMENTS = """
SELECT id, author, subreddit, body FROM comment_log
WHERE author IS NOT NULL AND author <> '[deleted]' AND body IS NOT NULL AND body <> '[deleted]'
"""

TOKENIZED_COMMENTS = """
SELECT id, author, subreddit,
       list_filter(regexp_split_to_array(lower(body), '[^a-z0-9]+'), lambda x: length(x) >= 4) AS tokens
FROM comment_log
WHERE author IS NOT NULL AND author <> '[deleted]' AND body IS NOT NULL AND body <> '[deleted]'
"""

TOKENS_WITHOUT_STOP_WORDS = "WITH " + _CLEAN_TOKENS + """
SELECT c.id, c.author, c.subreddit,
       coalesce((SELECT list(k.word ORDER BY k.p) FROM kept k WHERE k.rid = c.rid), []) AS filtered,
       CAST(len(t.tokens) - (SELECT count(*) FROM kept k WHERE k.rid = c.rid) AS INTEGER) AS n_removed
FROM clean c JOIN toks t ON t.rid = c.rid
"""

CLEANED_STOP_WORDS = """
SELECT DISTINCT lower(trim(word, E' \\t\\n\\r\\f' || chr(11))) AS word,
       regexp_full_match(lower(trim(word, E' \\t\\n\\r\\f' || chr(11))), '[a-z0-9]{4,}') AS can_match
FROM stop_words WHERE trim(word, E' \\t\\n\\r\\f' || chr(11)) <> ''
"""

VOCABULARY_AT_MIN_COUNT = "WITH " + _CLEAN_TOKENS + f"""
SELECT word, count(*) AS n_occurrences, count(DISTINCT rid) AS n_comments
FROM kept GROUP BY word HAVING count(*) >= {MIN_COUNT}
"""

COMMENT_VECTORS = "WITH " + _COMMENT_VECTORS + """
SELECT c.id, c.author, c.subreddit, v.vector, CAST(v.n_tokens AS INTEGER) AS n_tokens,
       CAST(v.n_known AS INTEGER) AS n_known
FROM clean c JOIN (SELECT rid, list(x ORDER BY i) AS vector, max(n_tokens) AS n_tokens,
                          max(n_known) AS n_known FROM cvec GROUP BY rid) v ON v.rid = c.rid
"""

COMMUNITY_PROFILES = "WITH " + _PROFILES + """
SELECT community, vector, n_comments FROM cprof
"""

AUTHOR_PROFILES = "WITH " + _PROFILES + """
SELECT author, vector, n_comments FROM aprof
"""

BOTH_PROFILES = "WITH " + _PROFILES + """
SELECT 'community' AS kind, community AS name, vector, n_comments FROM cprof
UNION ALL
SELECT 'author' AS kind, author AS name, vector, n_comments FROM aprof
"""

EMPTY_PROFILES = "WITH " + _PROFILES + """
SELECT 'author' AS kind, author AS name, n_comments FROM aprof WHERE n_nonzero = 0
UNION ALL
SELECT 'community' AS kind, community AS name, n_comments FROM cprof WHERE n_nonzero = 0
"""

PROFILE_LOOKUP = "WITH " + _PROFILES + r""",
req AS (
  SELECT request_id, lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS kind,
         regexp_replace(query, '^\s+|\s+$', '', 'g') AS name
  FROM lookup_requests)
SELECT r.request_id, r.kind, r.name,
       CASE WHEN r.kind = 'author' THEN a.vector ELSE c.vector END AS vector
FROM req r
LEFT JOIN aprof a ON r.kind = 'author' AND a.author = r.name
LEFT JOIN cprof c ON r.kind = 'subreddit' AND c.community = r.name
WHERE r.kind IN ('author', 'subreddit')
"""

PAIR_SIMILARITY = "WITH " + _PROFILES + f""",
pairs AS (SELECT author, subreddit AS community, count(*) AS n_comments FROM clean
          WHERE subreddit IS NOT NULL GROUP BY author, subreddit)
SELECT p.author, p.community, p.n_comments,
       greatest(-1.0, least(1.0, {_cosine('a.vector', 'c.vector')})) AS similarity
FROM pairs p JOIN aprof a ON a.author = p.author JOIN cprof c ON c.community = p.community
WHERE a.n_nonzero > 0 AND c.n_nonzero > 0
"""

AUTHOR_KEY_COLLISIONS = """
WITH names AS (
  SELECT DISTINCT author FROM comment_log
  WHERE author IS NOT NULL AND author <> '[deleted]' AND body IS NOT NULL AND body <> '[deleted]')
SELECT lower(author) AS key, list(author ORDER BY author) AS spellings, min(author) AS winner
FROM names GROUP BY lower(author) HAVING count(*) >= 2
"""

COMMUNITY_ACTIVITY_RANKED = """
SELECT subreddit AS community, count(*) AS n_comments,
       CAST(row_number() OVER (ORDER BY count(*) DESC, subreddit) AS INTEGER) AS rank
FROM comment_log WHERE subreddit IS NOT NULL GROUP BY subreddit
"""

AUTHOR_COMMUNITY_COUNTS = """
SELECT author, subreddit AS community, count(*) AS n_comments FROM comment_log
WHERE author IS NOT NULL AND author <> '[deleted]' AND subreddit IS NOT NULL
GROUP BY author, subreddit
"""

INACTIVE_AND_ACTIVE_COUNTS = f"""
SELECT count(*) FILTER (WHERE n <= {MAX_COUNT}) AS n_inactive,
       count(*) FILTER (WHERE n > {MAX_COUNT}) AS n_active
FROM (SELECT subreddit, count(*) AS n FROM comment_log WHERE subreddit IS NOT NULL GROUP BY subreddit)
"""

INACTIVE_COMMUNITIES = f"""
SELECT subreddit AS community, count(*) AS n_comments FROM comment_log
WHERE subreddit IS NOT NULL GROUP BY subreddit HAVING count(*) <= {MAX_COUNT}
"""

BUSIEST_PAIRS = f"""
SELECT CAST(row_number() OVER (ORDER BY n_comments DESC, author, community) AS INTEGER) AS trial_id,
       author, community, n_comments
FROM ({AUTHOR_COMMUNITY_COUNTS})
ORDER BY n_comments DESC, author, community LIMIT {TRIALS}
"""

ACTIVE_COMMUNITY_PROFILES = "WITH " + _CANDIDATES + f"""
SELECT p.community, p.vector, p.n_comments FROM cprof p JOIN activity a ON a.community = p.community
WHERE a.n > {MAX_COUNT}
"""

SIMILAR_COMMUNITIES = "WITH " + _CANDIDATES + f"""
SELECT community, CAST(rank AS INTEGER) AS rank, neighbor, similarity FROM (
  SELECT a.community, b.community AS neighbor,
         greatest(-1.0, least(1.0, {_cosine('a.vector', 'b.vector')})) AS similarity,
         row_number() OVER (PARTITION BY a.community
                            ORDER BY round({_cosine('a.vector', 'b.vector')}, 9) DESC, b.community) AS rank
  FROM cand a CROSS JOIN cand b)
WHERE rank <= {TOP_K}
"""

AUTHOR_RECOMMENDATIONS = "WITH " + _CANDIDATES + f"""
SELECT author, CAST(rank AS INTEGER) AS rank, community, similarity FROM (
  SELECT a.author, c.community,
         greatest(-1.0, least(1.0, {_cosine('a.vector', 'c.vector')})) AS similarity,
         row_number() OVER (PARTITION BY a.author
                            ORDER BY round({_cosine('a.vector', 'c.vector')}, 9) DESC, c.community) AS rank
  FROM aprof a CROSS JOIN cand c
  WHERE list_max(list_transform(a.vector, lambda x: abs(x))) > 0)
WHERE rank <= {TOP_K}
"""

UNSEEN_RECOMMENDATIONS = "WITH " + _CANDIDATES + f"""
SELECT author, CAST(rank AS INTEGER) AS rank, community, similarity FROM (
  SELECT a.author, c.community,
         greatest(-1.0, least(1.0, {_cosine('a.vector', 'c.vector')})) AS similarity,
         row_number() OVER (PARTITION BY a.author
                            ORDER BY round({_cosine('a.vector', 'c.vector')}, 9) DESC, c.community) AS rank
  FROM aprof a CROSS JOIN cand c
  WHERE list_max(list_transform(a.vector, lambda x: abs(x))) > 0
    AND (a.author, c.community) NOT IN (
      SELECT (author, subreddit) FROM comment_log WHERE author IS NOT NULL AND subreddit IS NOT NULL))
WHERE rank <= {TOP_K}
"""

# Each word's part of the similarity, for the first 20 recommendations and 5 words each.
RECOMMENDATION_WORDS = "WITH " + _CANDIDATES + f""",
recs AS ({AUTHOR_RECOMMENDATIONS[AUTHOR_RECOMMENDATIONS.index("SELECT author, CAST(rank"):]}),
weights AS (
  SELECT c.author, k.word, sum(1.0 / n.n_tokens) AS weight
  FROM kept k JOIN clean c ON c.rid = k.rid JOIN ntok n ON n.rid = k.rid GROUP BY c.author, k.word),
parts AS (
  SELECT r.author, r.rank, r.community, w.word,
         w.weight * list_dot_product(CAST(v.vector AS DOUBLE[]), c.vector)
         / (sqrt(list_dot_product(a.vector, a.vector)) * sqrt(list_dot_product(c.vector, c.vector))) AS contribution
  FROM recs r JOIN weights w ON w.author = r.author JOIN word_vectors v ON v.word = w.word
  JOIN aprof a ON a.author = r.author JOIN cand c ON c.community = r.community
  WHERE r.rank <= 20)
SELECT author, rank, community, CAST(position AS INTEGER) AS position, word, contribution FROM (
  SELECT *, row_number() OVER (PARTITION BY author, rank ORDER BY round(contribution, 9) DESC, word) AS position FROM parts)
WHERE position <= 5 AND round(contribution, 9) > 0
"""

AUTHOR_RECOMMENDATION_LISTS = f"""
SELECT author, list({{'community': community, 'similarity': similarity}} ORDER BY rank) AS recs
FROM ({AUTHOR_RECOMMENDATIONS}) GROUP BY author
"""

PROBE_VECTOR = [((i * 7) % 11 - 5) / 5.0 for i in range(25)]
_PROBE = "[" + ", ".join(repr(x) for x in PROBE_VECTOR) + "]::DOUBLE[]"

NEAREST_TO_PROBE_VECTOR = "WITH " + _CANDIDATES + f"""
SELECT CAST(rank AS INTEGER) AS rank, community, similarity FROM (
  SELECT c.community, greatest(-1.0, least(1.0, {_cosine(_PROBE, 'c.vector')})) AS similarity,
         row_number() OVER (ORDER BY round({_cosine(_PROBE, 'c.vector')}, 9) DESC, c.community) AS rank
  FROM cand c)
WHERE rank <= {TOP_K}
"""

_CURRENT_STORE = """
current AS MATERIALIZED (
  SELECT namespace, key, arg_max(value, (written_at, value)) AS value, max(written_at) AS written_at,
         count(*) AS n_puts
  FROM store_puts GROUP BY namespace, key),
decoded AS MATERIALIZED (
  SELECT namespace, key, value,
         json_valid(value) AND json_type(value) = 'ARRAY'
         AND coalesce(list_bool_and(list_transform(CAST(json_extract(value, '$[*]') AS JSON[]),
               lambda e: json_type(e) = 'ARRAY' AND json_array_length(e) = 2
                         AND json_type(e, '$[0]') = 'VARCHAR'
                         AND json_type(e, '$[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT'))), true)
         AS valid
  FROM current),
items AS MATERIALIZED (
  SELECT namespace, key, CAST(p AS INTEGER) AS position,
         json_extract_string(e, '$[0]') AS community, CAST(json_extract(e, '$[1]') AS DOUBLE) AS similarity
  FROM (SELECT namespace, key, unnest(CAST(json_extract(value, '$[*]') AS JSON[])) AS e,
               generate_subscripts(CAST(json_extract(value, '$[*]') AS JSON[]), 1) AS p
        FROM decoded WHERE valid))
"""

LATEST_STORE_RECORDS = "WITH " + _CURRENT_STORE + """
SELECT namespace, key, value, written_at, n_puts FROM current
"""

DECODED_STORE_PAYLOADS = "WITH " + _CURRENT_STORE + """
SELECT d.namespace, d.key, d.valid,
       CASE WHEN d.valid THEN CAST(json_array_length(d.value) AS INTEGER) END AS n_items,
       i.community AS top_community, i.similarity AS top_similarity
FROM decoded d LEFT JOIN items i ON i.namespace = d.namespace AND i.key = d.key AND i.position = 1
"""

EXPLODED_STORE_LISTS = "WITH " + _CURRENT_STORE + """
SELECT namespace, key, position, community, similarity FROM items
"""

_REQUESTS = r"""
req AS (
  SELECT request_id,
         CASE WHEN lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) IN ('author', 'subreddit')
              THEN lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) END AS ns,
         lower(regexp_replace(query, '^\s+|\s+$', '', 'g')) AS qkey
  FROM lookup_requests),
hits AS (
  SELECT r.request_id, r.ns, d.valid IS NOT NULL AND d.valid AS found, d.namespace, d.key
  FROM req r LEFT JOIN decoded d ON d.namespace = r.ns AND d.key = r.qkey AND d.valid)
"""

LOOKUP_FIRST_20 = "WITH " + _CURRENT_STORE + "," + _REQUESTS + """
SELECT h.request_id, h.found, i.position, i.community, i.similarity
FROM hits h JOIN items i ON i.namespace = h.namespace AND i.key = h.key AND i.position <= 20
WHERE h.found
UNION ALL
SELECT h.request_id, h.found, NULL, NULL, NULL FROM hits h
WHERE NOT h.found OR NOT EXISTS (SELECT 1 FROM items i WHERE i.namespace = h.namespace AND i.key = h.key)
"""

LOOKUP_MISSES_BY_KIND = "WITH " + _CURRENT_STORE + "," + _REQUESTS + """
SELECT coalesce(ns, 'invalid') AS kind_norm, count(*) AS n_requests,
       count(*) FILTER (WHERE found) AS n_found, count(*) FILTER (WHERE NOT found) AS n_missing
FROM hits GROUP BY coalesce(ns, 'invalid')
"""

DUMP_FILE_LISTING = """
SELECT dump_file, count(*) AS n_lines, sum(octet_length(encode(line)) + 1) AS n_bytes,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM comment_dump GROUP BY dump_file
"""

CURRENT_ROW_PER_ID = """
SELECT id, author, subreddit, body, created_utc, score, source_file, retrieved_on, n_copies FROM (
  SELECT *, count(*) OVER (PARTITION BY id) AS n_copies,
         row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST,
                            source_file DESC NULLS LAST, score DESC NULLS LAST, body DESC NULLS LAST,
                            author DESC NULLS LAST, subreddit DESC NULLS LAST,
                            created_utc DESC NULLS LAST) AS rn
  FROM comment_log)
WHERE rn = 1
"""

BUSIEST_COMMUNITY_FEBRUARY_SCAN = """
SELECT id, author, subreddit, body, created_utc FROM comment_log
WHERE subreddit = 'AskTheCommons'
  AND created_utc >= TIMESTAMPTZ '2025-02-01 00:00:00+00'
  AND created_utc < TIMESTAMPTZ '2025-03-01 00:00:00+00'
"""

WITHOUT_BUSIEST_PAIR = f"""
WITH top AS ({BUSIEST_PAIRS.replace(f'LIMIT {TRIALS}', 'LIMIT 1')})
SELECT id, author, subreddit, body, created_utc, score, source_file, retrieved_on
FROM comment_log
WHERE NOT (author IS NOT DISTINCT FROM (SELECT author FROM top)
           AND subreddit IS NOT DISTINCT FROM (SELECT community FROM top))
"""

RANDOM_COMMUNITY_PER_AUTHOR = f"""
SELECT author, arg_min(community, md5('42|' || author || '|' || community)) AS community,
       arg_min(n_comments, md5('42|' || author || '|' || community)) AS n_comments
FROM ({AUTHOR_COMMUNITY_COUNTS}) GROUP BY author
"""

# Holdout rows keep every body kind; a null body has no tokens.
_HOLDOUT_VECTORS = ("WITH " + _COMMENT_VECTORS.replace(
    "WHERE author IS NOT NULL AND author <> '[deleted]' AND body IS NOT NULL AND body <> '[deleted]'",
    "WHERE author IS NOT NULL AND author <> '[deleted]'"))

def _holdout_ranks(trials_sql: str) -> str:
    """Ranks per trial by rebuilding profiles without the hidden pair, trial by trial."""
    return _HOLDOUT_VECTORS + f""",
trials AS MATERIALIZED ({trials_sql}),
outside AS MATERIALIZED (
  SELECT t.trial_id, v.author, v.subreddit, v.i, v.x, v.n_nonzero
  FROM trials t JOIN cvec v
    ON NOT (v.author = t.author AND v.subreddit IS NOT DISTINCT FROM t.community)),
aprof_t AS MATERIALIZED (
  SELECT k.trial_id, list(s ORDER BY i) AS vector, max(nz) AS nz FROM (
    SELECT k.trial_id, k.i, sum(k.x) AS s, sum(k.n_nonzero) AS nz
    FROM outside k JOIN trials t ON t.trial_id = k.trial_id AND k.author = t.author
    GROUP BY k.trial_id, k.i) k GROUP BY k.trial_id),
cprof_t AS MATERIALIZED (
  SELECT trial_id, subreddit AS community, list(s ORDER BY i) AS vector, max(nz) AS nz FROM (
    SELECT trial_id, subreddit, i, sum(x) AS s, sum(n_nonzero) AS nz FROM outside
    WHERE subreddit IS NOT NULL GROUP BY trial_id, subreddit, i)
  GROUP BY trial_id, subreddit),
scored AS MATERIALIZED (
  SELECT c.trial_id, c.community, round({_cosine('a.vector', 'c.vector')}, 9) AS r
  FROM cprof_t c JOIN aprof_t a ON a.trial_id = c.trial_id
  WHERE c.nz > 0 AND a.nz > 0),
target AS (
  SELECT t.trial_id,
         (SELECT 1 + count(*) FROM scored b, scored h
          WHERE b.trial_id = t.trial_id AND h.trial_id = t.trial_id AND h.community = t.community
            AND b.community <> t.community
            AND (b.r > h.r OR (b.r = h.r AND b.community < t.community))) AS pos,
         EXISTS (SELECT 1 FROM scored h WHERE h.trial_id = t.trial_id AND h.community = t.community) AS cand,
         coalesce((SELECT nz FROM aprof_t a WHERE a.trial_id = t.trial_id), 0) AS anz
  FROM trials t)
SELECT t.trial_id, t.author, t.community, t.n_comments,
       CASE WHEN g.anz > 0 AND g.cand AND g.pos <= {TOP_K} THEN CAST(g.pos AS INTEGER) END AS rank,
       CASE WHEN g.anz = 0 THEN 'no_profile' WHEN g.cand AND g.pos <= {TOP_K} THEN 'ranked'
            ELSE 'miss' END AS status
FROM trials t JOIN target g ON g.trial_id = t.trial_id
"""


HOLDOUT_RANKS_FIXED_VECTORS = _holdout_ranks(BUSIEST_PAIRS)

HOLDOUT_HIT_RATE_AT_20 = f"""
SELECT count(*) AS n_trials, count(*) FILTER (WHERE status = 'ranked' AND rank <= 20) AS n_hits,
       CAST(count(*) FILTER (WHERE status = 'ranked' AND rank <= 20) AS DOUBLE) / nullif(count(*), 0)
         AS hit_rate
FROM ({HOLDOUT_RANKS_FIXED_VECTORS})
"""

RANDOM_HOLDOUT_RANKS_FIXED_VECTORS = f"""
SELECT author, community, n_comments, rank, status FROM ({_holdout_ranks(
    "SELECT author AS trial_id, author, community, n_comments FROM ("
    + RANDOM_COMMUNITY_PER_AUTHOR + ")")})
"""

# Good dump lines (a JSON object with a string id) converted to comment rows.
_DUMP_ROWS = """
dump_good AS MATERIALIZED (
  SELECT dump_file, line_no, line, received_at FROM comment_dump
  WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.id') = 'VARCHAR'),
dump_rows AS MATERIALIZED (
  SELECT json_extract_string(line, '$.id') AS id,
         json_extract_string(line, '$.author') AS author,
         json_extract_string(line, '$.subreddit') AS subreddit,
         json_extract_string(line, '$.body') AS body,
         to_timestamp(TRY_CAST(json_extract_string(line, '$.created_utc') AS DOUBLE)) AS created_utc,
         TRY_CAST(json_extract_string(line, '$.score') AS INTEGER) AS score,
         json_extract_string(line, '$.parent_id') AS parent_id,
         json_extract_string(line, '$.link_id') AS link_id,
         CASE WHEN coalesce(json_type(line, '$.edited'), 'NULL') = 'NULL' THEN NULL
              ELSE CAST(json_extract(line, '$.edited') AS VARCHAR) END AS edited,
         TRY_CAST(json_extract_string(line, '$.gilded') AS INTEGER) AS gilded,
         TRY_CAST(json_extract_string(line, '$.controversiality') AS INTEGER) AS controversiality,
         json_extract_string(line, '$.distinguished') AS distinguished,
         TRY_CAST(json_extract(line, '$.stickied') AS BOOLEAN) AS stickied,
         json_extract_string(line, '$.author_flair_text') AS author_flair_text,
         dump_file AS source_file,
         to_timestamp(TRY_CAST(json_extract_string(line, '$.retrieved_on') AS DOUBLE)) AS retrieved_on,
         received_at, line_no
  FROM dump_good)
"""

_COMMENT_COLUMNS = ("id, author, subreddit, body, created_utc, score, parent_id, link_id, edited, "
                    "gilded, controversiality, distinguished, stickied, author_flair_text, "
                    "source_file, retrieved_on")

_CURRENT_COMMENTS = _DUMP_ROWS + f""",
current_comments AS MATERIALIZED (
  SELECT {_COMMENT_COLUMNS} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY retrieved_on DESC NULLS LAST, source_file DESC NULLS LAST, score DESC NULLS LAST,
               body DESC NULLS LAST, author DESC NULLS LAST, subreddit DESC NULLS LAST,
               created_utc DESC NULLS LAST, parent_id DESC NULLS LAST, link_id DESC NULLS LAST,
               edited DESC NULLS LAST, gilded DESC NULLS LAST, controversiality DESC NULLS LAST,
               distinguished DESC NULLS LAST, stickied DESC NULLS LAST,
               author_flair_text DESC NULLS LAST) AS rn
    FROM (SELECT {_COMMENT_COLUMNS} FROM comment_log
          UNION ALL SELECT {_COMMENT_COLUMNS} FROM dump_rows))
  WHERE rn = 1)
"""

APPENDED_DUMP_ROWS = "WITH " + _DUMP_ROWS + f"""
SELECT {_COMMENT_COLUMNS} FROM dump_rows
WHERE source_file NOT IN (SELECT DISTINCT source_file FROM comment_log)
"""

CURRENT_COMMENTS = "WITH " + _CURRENT_COMMENTS + f"""
SELECT {_COMMENT_COLUMNS} FROM current_comments
"""

CURRENT_COMMENTS_SHORT = "WITH " + _CURRENT_COMMENTS + """
SELECT id, author, subreddit, body, created_utc, score, source_file, retrieved_on FROM current_comments
"""


def _over_current(fragment: str) -> str:
    """A fragment over the current comments instead of the comment table."""
    return fragment.replace("FROM comment_log", "FROM current_comments")


CURRENT_PROFILES = ("WITH " + _CURRENT_COMMENTS + "," + _over_current(_PROFILES) + """
SELECT 'community' AS kind, community AS name, vector, n_comments FROM cprof
UNION ALL
SELECT 'author' AS kind, author AS name, vector, n_comments FROM aprof
""")


def _ranked(keys: str, key: str, kind: str | None = None) -> str:
    kind_col = f"'{kind}' AS kind, " if kind else ""
    return f"""
  SELECT {kind_col}{key} AS key, CAST(rank AS INTEGER) AS rank, community, similarity FROM (
    SELECT q.{key}, c.community,
           greatest(-1.0, least(1.0, {_cosine('q.vector', 'c.vector')})) AS similarity,
           row_number() OVER (PARTITION BY q.{key}
                              ORDER BY round({_cosine('q.vector', 'c.vector')}, 9) DESC, c.community) AS rank
    FROM {keys} q CROSS JOIN cand c
    WHERE list_max(list_transform(q.vector, lambda x: abs(x))) > 0)
  WHERE rank <= {TOP_K}"""


_BOTH_KINDS = (_ranked("aprof", "author", "author") + "\nUNION ALL\n"
               + _ranked("(SELECT community AS ckey, vector FROM cand)", "ckey", "subreddit"))

AUTHOR_AND_COMMUNITY_RECOMMENDATIONS = "WITH " + _CANDIDATES + "\n" + _BOTH_KINDS

REFRESHED_RECOMMENDATIONS = ("WITH " + _CURRENT_COMMENTS + "," + _over_current(_CANDIDATES)
                             + "\n" + _BOTH_KINDS)



def changed_lists(last_publish: str) -> str:
    """The names listed under every serving key whose list changed after a time; null where it is gone."""
    def state(arrived: str) -> str:
        recs = REFRESHED_RECOMMENDATIONS.replace("FROM dump_rows))", f"FROM dump_rows WHERE {arrived}))")
        return f"""(
  SELECT kind AS namespace, lower(key) AS key, min(key) AS source_name, arg_min(names, key) AS names
  FROM (SELECT kind, key, list(community ORDER BY rank) AS names FROM ({recs}) GROUP BY kind, key)
  GROUP BY kind, lower(key))"""
    return f"""
SELECT namespace, key, n.source_name, n.names
FROM {state(f"received_at <= TIMESTAMPTZ '{last_publish}'")} o FULL JOIN {state("true")} n USING (namespace, key)
WHERE o.names IS DISTINCT FROM n.names
"""


TOUCHED_AUTHOR_RECOMMENDATIONS = ("WITH " + _CURRENT_COMMENTS + "," + _over_current(_CANDIDATES)
                                  + """,
touched AS (SELECT DISTINCT author FROM dump_rows
            WHERE author IS NOT NULL AND author <> '[deleted]'),
touched_profiles AS (SELECT a.* FROM aprof a JOIN touched t ON t.author = a.author)
SELECT key AS author, rank, community, similarity FROM ("""
                                  + _ranked("touched_profiles", "author") + ")")

DAILY_COUNTS_ON_TIME = "WITH " + _DUMP_ROWS + """
SELECT subreddit AS community, CAST(created_utc AS DATE) AS day, count(DISTINCT id) AS n_comments
FROM dump_rows
WHERE subreddit IS NOT NULL AND created_utc IS NOT NULL
  AND received_at <= created_utc + INTERVAL 48 HOUR
GROUP BY subreddit, CAST(created_utc AS DATE)
"""

ACTIVITY_CROSSINGS = "WITH " + _DUMP_ROWS + f""",
base AS (SELECT subreddit, count(*) AS n FROM comment_log WHERE subreddit IS NOT NULL GROUP BY subreddit),
arrivals AS (
  SELECT d.subreddit, d.received_at, coalesce(b.n, 0) AS start,
         coalesce(b.n, 0) + row_number() OVER (PARTITION BY d.subreddit
                                               ORDER BY d.received_at, d.source_file, d.line_no) AS running
  FROM dump_rows d LEFT JOIN base b ON b.subreddit = d.subreddit
  WHERE d.subreddit IS NOT NULL)
SELECT subreddit AS community, min(received_at) FILTER (WHERE running = {MAX_COUNT} + 1) AS became_active_at,
       max(running) AS final_count
FROM arrivals GROUP BY subreddit
HAVING max(start) <= {MAX_COUNT} AND max(running) > {MAX_COUNT}
"""

# Pairs first seen in the dump, ranked by what the comment table alone gives.
NEW_PAIR_RANKS = "WITH " + _DUMP_ROWS + "," + _CANDIDATES + f""",
posted AS (SELECT DISTINCT author, subreddit AS community FROM comment_log
           WHERE author IS NOT NULL AND author <> '[deleted]' AND subreddit IS NOT NULL),
fresh AS (SELECT DISTINCT author, subreddit AS community FROM dump_rows
          WHERE author IS NOT NULL AND author <> '[deleted]' AND subreddit IS NOT NULL
          EXCEPT SELECT author, community FROM posted),
unseen AS (SELECT f.author, c.community, c.vector, a.n FROM (SELECT DISTINCT author FROM fresh) f CROSS JOIN cand c
           JOIN activity a ON a.community = c.community ANTI JOIN posted p ON p.author = f.author AND p.community = c.community),
popular AS (SELECT author, community, row_number() OVER (PARTITION BY author ORDER BY n DESC, community) AS r FROM unseen),
known AS (SELECT author, vector FROM aprof WHERE list_max(list_transform(vector, lambda x: abs(x))) > 0),
alike AS (SELECT u.author, u.community, row_number() OVER (
            PARTITION BY u.author ORDER BY round({_cosine('k.vector', 'u.vector')}, 9) DESC, u.community) AS r
          FROM unseen u JOIN known k ON k.author = u.author)
SELECT f.author, f.community, CAST(CASE WHEN s.r <= {TOP_K} THEN s.r END AS INTEGER) AS rank,
       CAST(CASE WHEN p.r <= {TOP_K} THEN p.r END AS INTEGER) AS popularity_rank,
       CASE WHEN k.author IS NULL THEN 'no_profile' WHEN s.r <= {TOP_K} THEN 'ranked' ELSE 'miss' END AS status
FROM fresh f LEFT JOIN known k ON k.author = f.author
LEFT JOIN alike s ON s.author = f.author AND s.community = f.community
LEFT JOIN popular p ON p.author = f.author AND p.community = f.community
"""

QUARANTINED_LINES = r"""
SELECT dump_file, line_no,
       CASE WHEN regexp_full_match(line, '\s*') THEN 'empty'
            WHEN NOT json_valid(line) THEN 'malformed'
            WHEN json_type(line) <> 'OBJECT' THEN 'not_object'
            ELSE 'no_id' END AS reason,
       line
FROM comment_dump
WHERE regexp_full_match(line, '\s*') OR NOT json_valid(line) OR json_type(line) <> 'OBJECT'
   OR json_type(line, '$.id') IS DISTINCT FROM 'VARCHAR'
"""

_DUMP_FIELDS = """
fields AS MATERIALIZED (
  SELECT dump_file, field,
         CASE json_type(line, '$."' || field || '"')
              WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
              WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
              WHEN 'DOUBLE' THEN 'number' ELSE 'integer' END AS json_type
  FROM (SELECT dump_file, line, unnest(json_keys(line)) AS field FROM comment_dump
        WHERE json_valid(line) AND json_type(line) = 'OBJECT'))
"""

DUMP_FIELD_KINDS = "WITH " + _DUMP_FIELDS + """
SELECT dump_file, field, json_type, count(*) AS n_lines FROM fields GROUP BY ALL
"""

DUMP_INFERRED_SCHEMA = "WITH " + _DUMP_FIELDS + """
SELECT field,
       CASE WHEN count(*) FILTER (WHERE json_type <> 'null') = 0 THEN 'string'
            WHEN count(*) FILTER (WHERE json_type = 'integer') = count(*) FILTER (WHERE json_type <> 'null') THEN 'bigint'
            WHEN count(*) FILTER (WHERE json_type IN ('integer', 'number')) = count(*) FILTER (WHERE json_type <> 'null') THEN 'double'
            WHEN count(*) FILTER (WHERE json_type = 'boolean') = count(*) FILTER (WHERE json_type <> 'null') THEN 'boolean'
            ELSE 'string' END AS sql_type,
       count(*) FILTER (WHERE json_type <> 'null') AS n_present
FROM fields GROUP BY field
"""

WORD_MODEL_ROUND_TRIP = """
SELECT word, CAST(vector AS DOUBLE[]) AS vector FROM word_vectors
"""

ROWS_AND_BAD_LINES_PER_FILE = "WITH " + _DUMP_ROWS + f""",
bad AS ({QUARANTINED_LINES})
SELECT f.dump_file, coalesce(g.n, 0) AS n_rows, coalesce(b.n, 0) AS n_bad
FROM (SELECT DISTINCT dump_file FROM comment_dump
      WHERE dump_file NOT IN (SELECT DISTINCT source_file FROM comment_log)) f
LEFT JOIN (SELECT source_file, count(*) AS n FROM dump_rows GROUP BY source_file) g
  ON g.source_file = f.dump_file
LEFT JOIN (SELECT dump_file, count(*) AS n FROM bad GROUP BY dump_file) b ON b.dump_file = f.dump_file
"""

COMMUNITY_KEYWORDS = "WITH " + _CLEAN_TOKENS + f""",
said AS (SELECT DISTINCT c.rid, c.subreddit AS community, k.word FROM clean c JOIN kept k ON k.rid = c.rid
         WHERE c.subreddit IS NOT NULL),
here AS (SELECT community, word, count(*) AS n FROM said GROUP BY community, word),
everywhere AS (SELECT word, count(*) AS n FROM said GROUP BY word),
sizes AS (SELECT subreddit AS community, count(*) AS n FROM clean WHERE subreddit IS NOT NULL GROUP BY subreddit),
scored AS (
  SELECT h.community, h.word, h.n AS n_comments,
         h.n / s.n * ln((h.n / s.n) / (e.n / (SELECT sum(n) FROM sizes))) AS score
  FROM here h JOIN everywhere e ON e.word = h.word JOIN sizes s ON s.community = h.community
  WHERE h.community IN (SELECT subreddit FROM comment_log GROUP BY subreddit HAVING count(*) > {MAX_COUNT}))
SELECT community, row_number() OVER (PARTITION BY community ORDER BY round(score, 9) DESC, word) AS rank,
       word, n_comments, score
FROM scored WHERE round(score, 9) > 0 QUALIFY rank <= 10
"""

COMMENTS_WITHOUT_WITHDRAWN_TEXT = "WITH " + _DUMP_ROWS + f""",
versions AS (
  SELECT id, body, author, rank() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST) AS age
  FROM (SELECT id, body, author, retrieved_on FROM comment_log
        UNION ALL SELECT id, body, author, retrieved_on FROM dump_rows)),
marks AS (
  SELECT id, coalesce(bool_or(body = '[deleted]'), false) AS deleted, coalesce(bool_or(body = '[removed]'), false) AS removed,
         coalesce(bool_or(author = '[deleted]'), false) AS author_gone
  FROM versions WHERE age = 1 GROUP BY id)
SELECT {_COMMENT_COLUMNS}
FROM (SELECT c.* REPLACE (
        CASE WHEN m.deleted THEN '[deleted]' WHEN m.removed THEN '[removed]' ELSE c.body END AS body,
        CASE WHEN m.author_gone THEN '[deleted]' ELSE c.author END AS author,
        CASE WHEN NOT m.author_gone THEN c.author_flair_text END AS author_flair_text)
      FROM comment_log c JOIN marks m ON m.id = c.id)
"""
