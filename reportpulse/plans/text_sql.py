"""The text queries stated as plain SQL over the input tables.

Written for DuckDB over ``report_docs``, ``stop_words`` and ``abbreviations`` registered
under their own names. Sentences are rebuilt relationally (one row per word, a running
count of sentence ends), an independent route to what ``sentences.py`` computes inside
each row's arrays; the tests compare the two. The common table expressions below chain
into each other, from cleaned text to kept sentence tokens.
"""

# Whitespace: Unicode space separators, tab to carriage return, U+001C-U+001F and U+0085.
WS = r"[\p{Z}\t-\r\x1c-\x1f\x85]"
# Tokens: runs of letters, numbers and '_', or runs of anything else but whitespace.
TOKEN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\p{Z}\t-\r\x1c-\x1f\x85]+"
# The 32 ASCII punctuation characters, always stopwords, quoted for an SQL string literal
# (the apostrophe doubled).
ASCII_PUNCTUATION = "!\"#$%&''()*+,-./:;<=>?@[\\]^_`{|}~"

CLEANED = rf"""
cleaned AS (
  SELECT doc_path,
         trim(regexp_replace(regexp_replace(text, '-\n+', '', 'g'), '{WS}+', ' ', 'g'), ' ')
           AS text
  FROM report_docs
)"""

TRIMMED = CLEANED + r""",
split_words AS (
  SELECT doc_path, text IS NULL AS is_null,
         CASE WHEN text IS NULL THEN []::VARCHAR[]
              ELSE list_filter(string_split(text, ' '), lambda w: w <> '') END AS words
  FROM cleaned
),
trimmed AS (
  SELECT doc_path, len(words)::BIGINT AS n_words,
         CASE WHEN is_null THEN NULL
              ELSE array_to_string(list_slice(words,
                     floor(len(words) * 0.1::DOUBLE)::BIGINT + 1,
                     floor(len(words) * 0.9::DOUBLE)::BIGINT), ' ') END AS text
  FROM split_words
)"""

SENTENCES = TRIMMED + rf""",
abbrevs AS (
  SELECT DISTINCT lower(regexp_replace(abbrev, '^{WS}+|{WS}+$', '', 'g')) AS abbrev
  FROM abbreviations
),
word_rows AS (
  SELECT doc_path, unnest(w) AS word, generate_subscripts(w, 1) AS pos, len(w) AS n
  FROM (SELECT doc_path, list_filter(string_split(text, ' '), lambda x: x <> '') AS w
        FROM trimmed WHERE text IS NOT NULL AND text <> '')
),
flagged AS (
  SELECT r.doc_path, r.word, r.pos,
         regexp_matches(r.word, '[.!?]$') AND r.pos < r.n AND a.abbrev IS NULL AS ends
  FROM word_rows r
  LEFT JOIN abbrevs a
    ON regexp_matches(r.word, '\.$') AND lower(regexp_replace(r.word, '\.$', '')) = a.abbrev
),
numbered AS (
  SELECT doc_path, word, pos,
         coalesce(sum(ends::INT) OVER (PARTITION BY doc_path ORDER BY pos
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::INT AS sent_idx
  FROM flagged
),
sentences AS (
  SELECT doc_path, sent_idx, string_agg(word, ' ' ORDER BY pos) AS sentence
  FROM numbered GROUP BY doc_path, sent_idx
)"""

STOPWORDS = rf"""
stopwords AS (
  SELECT DISTINCT word FROM (
    SELECT lower(regexp_replace(word, '^{WS}+|{WS}+$', '', 'g')) AS word FROM stop_words
    UNION ALL
    SELECT unnest(string_split('{ASCII_PUNCTUATION}', ''))
  ) WHERE word IS NOT NULL AND word <> ''
)"""

TOKENIZED = SENTENCES + rf""",
tokenized AS (
  SELECT doc_path, sent_idx,
         list_transform(regexp_extract_all(sentence, '{TOKEN}'), lambda t: lower(t)) AS tokens
  FROM sentences
)"""

# Kept sentences: tokens of 4+ code points, not stopwords, all letters or holding '_' and
# no decimal digit; only sentences left with 6+ tokens.
KEPT = TOKENIZED + "," + STOPWORDS + r""",
stoplist AS (SELECT list(word) AS stops FROM stopwords),
filtered AS (
  SELECT doc_path, sent_idx,
         list_filter(tokens, lambda t: length(t) >= 4 AND NOT list_contains(stops, t)
           AND (regexp_full_match(t, '\p{L}+')
                OR (contains(t, '_') AND NOT regexp_matches(t, '\p{Nd}')))) AS tokens
  FROM tokenized, stoplist
),
kept AS (SELECT doc_path, sent_idx, tokens FROM filtered WHERE len(tokens) >= 6)"""

DOC_TOKENS = KEPT + """,
doc_tokens AS (
  SELECT d.doc_path,
         coalesce(flatten(list(k.tokens ORDER BY k.sent_idx)
                          FILTER (WHERE k.tokens IS NOT NULL)), []::VARCHAR[]) AS tokens
  FROM report_docs d LEFT JOIN kept k ON d.doc_path = k.doc_path
  GROUP BY d.doc_path
)"""


def ngram_counts(n: int) -> str:
    """Counts of the space-joined n-grams of each document's token list."""
    return f"""
WITH {DOC_TOKENS},
grams AS (
  SELECT doc_path,
         unnest(list_transform(range(1, len(tokens) - {n} + 2),
                               lambda i: array_to_string(list_slice(tokens, i, i + {n - 1}), ' ')))
           AS ngram
  FROM doc_tokens WHERE len(tokens) >= {n}
)
SELECT doc_path, ngram, count(*) AS n FROM grams GROUP BY doc_path, ngram
"""


CLEAN_TEXT = f"WITH {CLEANED} SELECT doc_path, text FROM cleaned"
TRIM_TEXT_EDGES = f"WITH {TRIMMED} SELECT doc_path, n_words, text FROM trimmed"
SPLIT_SENTENCES = f"WITH {SENTENCES} SELECT doc_path, sent_idx, sentence FROM sentences"
TOKENIZE_SENTENCES = f"WITH {TOKENIZED} SELECT doc_path, sent_idx, tokens FROM tokenized"
SENTENCE_TOKENS = f"WITH {KEPT} SELECT doc_path, sent_idx, tokens FROM kept"
DOCUMENT_TOKENS = f"WITH {DOC_TOKENS} SELECT doc_path, tokens FROM doc_tokens"
DOCUMENT_BIGRAMS = ngram_counts(2)
DOCUMENT_TRIGRAMS = ngram_counts(3)
STOPWORD_SET = f"WITH {STOPWORDS} SELECT word FROM stopwords"
