"""The sentiment and index queries stated as plain SQL over the input tables.

Written for DuckDB over the input tables registered under their own names. Kept sentences
come from the text statements; hits are counted per sentence row and document measures
are a grouped aggregate, where ``sentiment.py`` computes all of it inside each document's
arrays. The tests compare the two.
"""

from reportpulse.plans.manifest_sql import CLEAN_MANIFEST_ROWS, parsed_created
from reportpulse.plans.text_sql import KEPT

# Positive and negative entries as written (duplicates once), as two one-row lists.
LEXICON = """
lexicon AS (
  SELECT coalesce((SELECT list(DISTINCT word) FROM sentiment_words
                   WHERE category = 'mejora'), []::VARCHAR[]) AS pos,
         coalesce((SELECT list(DISTINCT word) FROM sentiment_words
                   WHERE category = 'deterioro'), []::VARCHAR[]) AS neg
)"""

# Dated Spanish manifest rows, one per doc_path: smallest source_path, then created text.
REPORTS = f"""
reports AS (
  SELECT doc_path, source_path, lang, created FROM (
    SELECT doc_path, source_path, lang, created,
           row_number() OVER (PARTITION BY doc_path ORDER BY source_path, created_text) AS rn
    FROM (SELECT doc_path, source_path, lang, created AS created_text,
                 {parsed_created("created")} AS created
          FROM report_manifest WHERE lang = 'es')
    WHERE created IS NOT NULL)
  WHERE rn = 1
)"""

# The chain from kept sentences to document measures and polarity, without the text
# chain it starts from, so other statements can append it to their own.
HITS_TAIL = LEXICON + """,
hits AS (
  SELECT doc_path, sent_idx,
         len(list_filter(tokens, lambda t: list_contains(pos, t)))::BIGINT AS p,
         len(list_filter(tokens, lambda t: list_contains(neg, t)))::BIGINT AS n
  FROM kept, lexicon
),
sentence_scores AS (
  SELECT doc_path, sent_idx, p, n, p + n > 0 AS has_hits,
         CASE WHEN p + n > 0 THEN (p - n)::DOUBLE / ((p + n)::DOUBLE / 2.0) END AS score
  FROM hits
),
measures AS (
  SELECT doc_path, avg(score) AS score, count(score)::BIGINT AS n_scored,
         count(*)::BIGINT AS n_sentences
  FROM sentence_scores GROUP BY doc_path
)"""

HITS = KEPT + "," + HITS_TAIL

SCORES_TAIL = HITS_TAIL + "," + REPORTS + """,
scores AS (
  SELECT r.doc_path, r.source_path, r.lang, r.created, m.score, m.n_scored, m.n_sentences
  FROM reports r LEFT JOIN measures m ON r.doc_path = m.doc_path
),
polarity AS (
  SELECT doc_path, created, score,
         CASE WHEN round(score, 9) > 0 THEN 'positive'
              WHEN round(score, 9) < 0 THEN 'negative' ELSE 'neutral' END AS polarity
  FROM scores
)"""

SCORES = KEPT + "," + SCORES_TAIL


def monthly_index(where: str = "TRUE") -> str:
    """The gap-filled monthly index of the scored reports matching ``where``."""
    return f"""
WITH {SCORES},
monthly AS (
  SELECT last_day(created::DATE) AS month, count(*) AS n_docs, sum(n_scored) AS n_scored,
         sum(n_sentences) AS n_sentences, avg(score) AS score
  FROM scores WHERE {where} GROUP BY 1
),
months AS (
  SELECT last_day(unnest(generate_series(date_trunc('month', min(month)),
                                         date_trunc('month', max(month)),
                                         INTERVAL 1 MONTH))::DATE) AS month
  FROM monthly
)
SELECT m.month, coalesce(x.n_docs, 0)::BIGINT AS n_docs, x.n_scored::BIGINT AS n_scored,
       x.n_sentences::BIGINT AS n_sentences, x.score
FROM months m LEFT JOIN monthly x ON m.month = x.month
"""


FIRST_HALF_2016 = "created >= TIMESTAMP '2016-01-01' AND created < TIMESTAMP '2016-07-01'"

LEXICON_ENTRIES = "SELECT category, word, count(*) AS n FROM sentiment_words GROUP BY ALL"

SENTENCE_LEXICON_HITS = f"""
WITH {HITS}, {REPORTS}
SELECT doc_path, sent_idx, p, n FROM hits WHERE doc_path IN (SELECT doc_path FROM reports)
"""

SENTENCE_SCORES = f"""
WITH {HITS}, {REPORTS}
SELECT doc_path, sent_idx, p, n, has_hits, score FROM sentence_scores
WHERE doc_path IN (SELECT doc_path FROM reports)
"""

DOCUMENT_SCORES = f"""
WITH {HITS}
SELECT d.doc_path, m.score, m.n_scored, m.n_sentences
FROM report_docs d LEFT JOIN measures m ON d.doc_path = m.doc_path
"""

SCORE_REPORTS = f"""
WITH {SCORES}
SELECT doc_path, source_path, lang, created, score, n_scored, n_sentences FROM scores
"""

DOCUMENT_POLARITY = f"WITH {SCORES} SELECT doc_path, created, score, polarity FROM polarity"

DOCUMENTS_IN_PERIOD = f"""
WITH {SCORES}
SELECT doc_path, created, score, polarity FROM polarity WHERE {FIRST_HALF_2016}
"""

PERIOD_POLARITY_DOCUMENTS = f"""
WITH {SCORES}
SELECT doc_path, created, score, polarity FROM polarity
WHERE {FIRST_HALF_2016} AND polarity = 'negative'
"""

MONTHLY_SENTIMENT_INDEX = monthly_index()

MONTHLY_INDEX_2016 = monthly_index(
    "created >= TIMESTAMP '2016-01-01' AND created < TIMESTAMP '2017-01-01'")

INDEX_REVISIONS = f"""
WITH {SCORES},
arrivals AS (
  SELECT last_day(s.created::DATE) AS month, s.score,
         last_day(greatest(s.created::TIMESTAMP, f.modification_time::TIMESTAMP)::DATE) AS as_of
  FROM scores s LEFT JOIN report_files f ON s.source_path = f.path
)
SELECT k.month, k.as_of, count(*) FILTER (WHERE a.as_of = k.as_of) AS n_new,
       count(*) AS n_docs, avg(a.score) AS score
FROM (SELECT DISTINCT month, as_of FROM arrivals) k
JOIN arrivals a ON a.month = k.month AND a.as_of <= k.as_of
GROUP BY k.month, k.as_of
"""

CORPUS_FUNNEL = f"""
WITH {SCORES}, clean AS ({CLEAN_MANIFEST_ROWS})
SELECT count(*) AS n_manifest,
       count(*) FILTER (WHERE d.doc_path IS NULL) AS n_missing,
       count(e.doc_path) AS n_spanish,
       count(p.doc_path) AS n_dated,
       count(s.n_sentences) AS n_kept,
       count(s.score) AS n_scored,
       count(*) FILTER (WHERE p.polarity = 'positive') AS n_positive,
       count(*) FILTER (WHERE p.polarity = 'negative') AS n_negative,
       count(*) FILTER (WHERE p.polarity = 'neutral') AS n_neutral
FROM clean c
LEFT JOIN (SELECT DISTINCT doc_path FROM report_docs) d ON c.doc_path = d.doc_path
LEFT JOIN (SELECT DISTINCT doc_path FROM report_manifest WHERE lang = 'es') e
  ON c.doc_path = e.doc_path
LEFT JOIN scores s ON c.doc_path = s.doc_path
LEFT JOIN polarity p ON c.doc_path = p.doc_path
"""

LEXICON_WORD_FREQUENCY_BY_MONTH = f"""
WITH {KEPT}, {REPORTS},
words AS (SELECT DISTINCT category, word FROM sentiment_words
          WHERE category IN ('mejora', 'deterioro')),
occurrences AS (
  SELECT k.doc_path, last_day(r.created::DATE) AS month, unnest(k.tokens) AS token
  FROM kept k JOIN reports r ON k.doc_path = r.doc_path
)
SELECT o.month, w.category, w.word, count(*) AS n_occurrences,
       count(DISTINCT o.doc_path) AS n_docs
FROM occurrences o JOIN words w ON o.token = w.word
GROUP BY o.month, w.category, w.word
"""

FIRM_MONTHLY_INDEX = f"""
WITH {SCORES},
firms AS (
  SELECT *, nullif(regexp_extract(substr(source_path, 16), '^([^/]+)/', 1), '') AS firm
  FROM scores WHERE starts_with(source_path, '/data/informes/')
),
monthly AS (
  SELECT firm, last_day(created::DATE) AS month, count(*) AS n_docs,
         sum(n_scored) AS n_scored, sum(n_sentences) AS n_sentences, avg(score) AS score
  FROM firms WHERE firm IS NOT NULL GROUP BY 1, 2
),
months AS (
  SELECT firm, last_day(unnest(generate_series(date_trunc('month', min(month)),
                                               date_trunc('month', max(month)),
                                               INTERVAL 1 MONTH))::DATE) AS month
  FROM monthly GROUP BY firm
)
SELECT m.firm, m.month, coalesce(x.n_docs, 0)::BIGINT AS n_docs, x.n_scored::BIGINT AS n_scored,
       x.n_sentences::BIGINT AS n_sentences, x.score
FROM months m LEFT JOIN monthly x ON m.firm = x.firm AND m.month = x.month
"""

# Discrete percentiles at the exact rank ceil(q * N) of each month's non-NULL scores; the
# approximate job returns a score within 1% of N positions of it, and the same score when
# the month is small enough for the approximation to be exact.
MONTHLY_SCORE_QUANTILES = f"""
WITH {SCORES},
ranked AS (
  SELECT last_day(created::DATE) AS month, score,
         row_number() OVER (PARTITION BY last_day(created::DATE) ORDER BY score) AS r,
         count(*) OVER (PARTITION BY last_day(created::DATE)) AS n
  FROM scores WHERE score IS NOT NULL
)
SELECT month, max(n)::BIGINT AS n_scored_docs,
       max(score) FILTER (WHERE r = greatest(1, ceil(0.1 * n))) AS p10,
       max(score) FILTER (WHERE r = greatest(1, ceil(0.5 * n))) AS p50,
       max(score) FILTER (WHERE r = greatest(1, ceil(0.9 * n))) AS p90,
       avg(score) AS mean
FROM ranked GROUP BY month
"""

LEXICON_CANDIDATES = f"""
WITH {HITS}, {REPORTS},
toned AS (
  SELECT h.p > h.n AS positive, k.tokens
  FROM hits h JOIN kept k ON h.doc_path = k.doc_path AND h.sent_idx = k.sent_idx
  WHERE h.p <> h.n AND h.doc_path IN (SELECT doc_path FROM reports)
),
totals AS (
  SELECT count(*) FILTER (positive)::DOUBLE AS all_p, count(*) FILTER (NOT positive)::DOUBLE AS all_n
  FROM toned
),
terms AS (
  SELECT term, count(*) FILTER (positive) AS p, count(*) FILTER (NOT positive) AS n
  FROM (SELECT positive, unnest(list_distinct(tokens)) AS term FROM toned) GROUP BY term
),
cells AS (
  SELECT term, p AS seen, (p + n) * all_p / (all_p + all_n) AS expected FROM terms, totals
  UNION ALL SELECT term, n, (p + n) * all_n / (all_p + all_n) FROM terms, totals
  UNION ALL SELECT term, all_p - p, (all_p + all_n - p - n) * all_p / (all_p + all_n) FROM terms, totals
  UNION ALL SELECT term, all_n - n, (all_p + all_n - p - n) * all_n / (all_p + all_n) FROM terms, totals
),
strengths AS (
  SELECT term, 2 * sum(CASE WHEN seen > 0 THEN seen * ln(seen / expected) ELSE 0 END) AS strength
  FROM cells GROUP BY term
)
SELECT term, p AS n_positive, n AS n_negative, strength,
       CASE WHEN p * all_n > n * all_p THEN 'positive' WHEN p * all_n < n * all_p THEN 'negative'
            ELSE 'neutral' END AS side
FROM terms JOIN strengths USING (term), totals, lexicon
WHERE NOT list_contains(pos, term) AND NOT list_contains(neg, term)
"""
