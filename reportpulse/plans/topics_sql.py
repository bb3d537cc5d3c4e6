"""The vocabulary queries of the topic jobs stated as plain SQL over the input tables.

Written for DuckDB over the input tables registered under their own names; the documents
are the scored reports (dated Spanish manifest rows) with their kept-sentence tokens.
The tests compare these statements with ``topics.py``.
"""

from reportpulse.plans.sentiment_sql import REPORTS
from reportpulse.plans.text_sql import DOC_TOKENS

# Terms must occur in at least this many documents to enter the vocabulary.
MIN_DOC_FREQ = 2

TERMS = DOC_TOKENS + "," + REPORTS + """,
report_terms AS (
  SELECT t.doc_path, unnest(t.tokens) AS term
  FROM doc_tokens t JOIN reports r ON t.doc_path = r.doc_path
),
tdf AS (
  SELECT term, count(DISTINCT doc_path) AS doc_freq, count(*) AS n_total
  FROM report_terms GROUP BY term
)"""

VOCABULARY = TERMS + f""",
vocabulary AS (
  SELECT (row_number() OVER (ORDER BY doc_freq DESC, term) - 1)::INT AS term_id, term, doc_freq
  FROM tdf WHERE doc_freq >= {MIN_DOC_FREQ}
)"""

TERM_DOCUMENT_FREQUENCY = f"WITH {TERMS} SELECT term, doc_freq, n_total FROM tdf"

TOPIC_VOCABULARY = f"WITH {VOCABULARY} SELECT term_id, term, doc_freq FROM vocabulary"

BAG_OF_WORDS = f"""
WITH {VOCABULARY}
SELECT t.doc_path, v.term_id, count(*) AS n
FROM report_terms t JOIN vocabulary v ON t.term = v.term
GROUP BY t.doc_path, v.term_id
"""
