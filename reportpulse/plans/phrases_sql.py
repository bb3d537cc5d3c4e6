"""The collocation and phrase queries stated as plain SQL over the input tables.

Written for DuckDB over the input tables registered under their own names. Keys are
counted from one row per token and one row per adjacent pair, and greedy merging is
stated with runs of candidate positions; ``phrases.py`` does the same inside each
sentence's arrays. The tests compare the two. Each phrase level is the same pair of steps
(count and score, then merge), so the common table expressions of a level come from two
functions named by the level.
"""

from reportpulse.plans.sentiment_sql import SCORES_TAIL
from reportpulse.plans.text_sql import KEPT

# Collocation defaults: a pair needs more than MIN_COUNT joint occurrences, its score must
# exceed THRESHOLD, and merged tokens are joined with DELIMITER.
MIN_COUNT = 5
THRESHOLD = 10
DELIMITER = "_"


def scored_pairs(level: str, source: str) -> str:
    """``{level}_counts (key, n)``, ``{level}_scored (a, b, n_ab, n_a, n_b, score)`` and
    ``{level}_phrases (a, b)`` over the sentences of ``source (doc_path, sent_idx, tokens)``."""
    return f"""
{level}_keys AS (
  SELECT unnest(tokens) AS key FROM {source}
  UNION ALL
  SELECT unnest(list_transform(range(1, len(tokens)),
                               lambda i: tokens[i] || '{DELIMITER}' || tokens[i + 1]))
  FROM {source}
),
{level}_counts AS (SELECT key, count(*) AS n FROM {level}_keys GROUP BY key),
{level}_pairs AS (
  SELECT DISTINCT p.a, p.b FROM (
    SELECT unnest(list_transform(range(1, len(tokens)),
                                 lambda i: {{'a': tokens[i], 'b': tokens[i + 1]}})) AS p
    FROM {source})
),
{level}_scored AS (
  SELECT p.a, p.b, ab.n AS n_ab, ca.n AS n_a, cb.n AS n_b,
         (ab.n - {MIN_COUNT})::DOUBLE / ca.n::DOUBLE / cb.n::DOUBLE
           * (SELECT count(*) FROM {level}_counts)::DOUBLE AS score
  FROM {level}_pairs p
  JOIN {level}_counts ab ON ab.key = p.a || '{DELIMITER}' || p.b
  JOIN {level}_counts ca ON ca.key = p.a
  JOIN {level}_counts cb ON cb.key = p.b
),
{level}_phrases AS (SELECT a, b FROM {level}_scored WHERE score > {THRESHOLD})"""


def merged_sentences(name: str, source: str, phrases: str) -> str:
    """``{name} (doc_path, sent_idx, tokens, parts, n_merges)``: the sentences of ``source``
    (with ``parts``, the number of original tokens in each token) merged greedily left to
    right with the pairs of ``phrases``.

    Candidate positions (a phrase starts there) that follow each other form a run, and the
    1st, 3rd, 5th... position of each run is merged with the token after it.
    """
    return f"""
{name}_positions AS (
  SELECT doc_path, sent_idx, tokens, parts, unnest(range(1, len(tokens) + 1)) AS pos
  FROM {source}
),
{name}_candidates AS (
  SELECT x.doc_path, x.sent_idx, x.pos
  FROM {name}_positions x JOIN {phrases} l ON l.a = x.tokens[x.pos] AND l.b = x.tokens[x.pos + 1]
  WHERE x.pos < len(x.tokens)
),
{name}_picked AS (
  SELECT doc_path, sent_idx, pos FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_path, sent_idx, run ORDER BY pos) AS k
    FROM (SELECT *, pos - row_number() OVER (PARTITION BY doc_path, sent_idx ORDER BY pos)
                   AS run
          FROM {name}_candidates))
  WHERE k % 2 = 1
),
{name}_marks AS (
  SELECT x.doc_path, x.sent_idx, x.pos, x.tokens, x.parts,
         s.pos IS NOT NULL AS starts, c.pos IS NOT NULL AS consumed
  FROM {name}_positions x
  LEFT JOIN {name}_picked s ON s.doc_path = x.doc_path AND s.sent_idx = x.sent_idx
                           AND s.pos = x.pos
  LEFT JOIN {name}_picked c ON c.doc_path = x.doc_path AND c.sent_idx = x.sent_idx
                           AND c.pos = x.pos - 1
),
{name} AS (
  SELECT doc_path, sent_idx,
         list(CASE WHEN starts THEN tokens[pos] || '{DELIMITER}' || tokens[pos + 1]
                   ELSE tokens[pos] END ORDER BY pos) FILTER (WHERE NOT consumed) AS tokens,
         list(CASE WHEN starts THEN parts[pos] + parts[pos + 1] ELSE parts[pos] END
              ORDER BY pos) FILTER (WHERE NOT consumed) AS parts,
         (count(*) FILTER (WHERE starts))::INT AS n_merges
  FROM {name}_marks GROUP BY doc_path, sent_idx
)"""


# Kept sentences of the documents that have a Spanish manifest row, dated or not.
CORPUS = KEPT + """,
spanish_docs AS (SELECT DISTINCT doc_path FROM report_manifest WHERE lang = 'es'),
corpus AS (
  SELECT doc_path, sent_idx, tokens, list_transform(tokens, lambda t: 1) AS parts FROM kept
  WHERE doc_path IN (SELECT doc_path FROM spanish_docs)
)"""

LEVEL1 = CORPUS + "," + scored_pairs("level1", "corpus")
MERGED1 = LEVEL1 + "," + merged_sentences("merged1", "corpus", "level1_phrases")
LEVEL2 = MERGED1 + "," + scored_pairs("level2", "merged1")
MERGED2 = LEVEL2 + "," + merged_sentences("merged2", "merged1", "level2_phrases")

COLLOCATION_COUNTS = f"WITH {LEVEL1} SELECT key, n FROM level1_counts"

LEVEL1_PHRASES = f"""
WITH {LEVEL1}
SELECT a, b, n_ab, n_a, n_b, score FROM level1_scored WHERE score > {THRESHOLD}
"""

MERGE_PHRASES = f"WITH {MERGED1} SELECT doc_path, sent_idx, tokens, n_merges FROM merged1"

LEARN_PHRASES = f"""
WITH {LEVEL2}
SELECT 1 AS level, a, b, n_ab, score FROM level1_scored WHERE score > {THRESHOLD}
UNION ALL
SELECT 2 AS level, a, b, n_ab, score FROM level2_scored WHERE score > {THRESHOLD}
"""

PHRASED_SENTENCES = f"""
WITH {MERGED2}
SELECT doc_path, sent_idx, array_to_string(tokens, ' ') AS text FROM merged2
"""

# The phrase view: merged tokens pass the token filter again (4+ code points, not in the
# stopword list of the text statements, all letters or holding '_' and no decimal digit),
# sentences need 6+ tokens, and each Spanish document concatenates its kept sentences in
# order (empty when none). Part counts follow their tokens.
PHRASE_VIEW = MERGED2 + r""",
kept_positions AS (
  SELECT doc_path, sent_idx, tokens, parts,
         list_filter(range(1, len(tokens) + 1), lambda i: length(tokens[i]) >= 4
           AND NOT list_contains(stops, tokens[i])
           AND (regexp_full_match(tokens[i], '\p{L}+')
                OR (contains(tokens[i], '_') AND NOT regexp_matches(tokens[i], '\p{Nd}'))))
           AS keep
  FROM merged2, stoplist
),
gated AS (
  SELECT doc_path, sent_idx, list_transform(keep, lambda i: tokens[i]) AS tokens,
         list_transform(keep, lambda i: parts[i]) AS parts
  FROM kept_positions WHERE len(keep) >= 6
)"""

PHRASED_DOCUMENT_TOKENS = f"""
WITH {PHRASE_VIEW}
SELECT d.doc_path,
       coalesce(flatten(list(g.tokens ORDER BY g.sent_idx) FILTER (WHERE g.tokens IS NOT NULL)),
                []::VARCHAR[]) AS tokens
FROM spanish_docs d LEFT JOIN gated g ON d.doc_path = g.doc_path
GROUP BY d.doc_path
"""

# Phrases (tokens made of two or more original tokens) of the positive and of the negative
# reports, the 20 most frequent of each, ties by phrase.
TOP_PHRASES_BY_POLARITY = f"""
WITH {PHRASE_VIEW}, {SCORES_TAIL},
occurrences AS (
  SELECT g.doc_path, p.polarity, unnest(g.tokens) AS phrase, unnest(g.parts) AS n_parts
  FROM gated g JOIN polarity p ON g.doc_path = p.doc_path
  WHERE p.polarity IN ('positive', 'negative')
),
counted AS (
  SELECT polarity, phrase, count(*) AS n_occurrences, count(DISTINCT doc_path) AS n_docs
  FROM occurrences WHERE n_parts >= 2 GROUP BY polarity, phrase
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY polarity ORDER BY n_occurrences DESC, phrase)
              AS rank
  FROM counted
)
SELECT polarity, rank::INT AS rank, phrase, n_occurrences, n_docs FROM ranked WHERE rank <= 20
"""
