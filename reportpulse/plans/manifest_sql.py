"""The manifest and store queries stated as plain SQL over the input tables.

Each constant is one statement over tables registered under their own names
(``report_docs``, ``report_manifest``, ``lang_profiles``). They are written for DuckDB and
serve as independent statements of what the Spark jobs in ``manifest.py`` return; the
tests compare the two.
"""

# ISO 8601 creation dates: yyyy-mm-dd, optionally 'T' or one space and hh:mm, optional :ss
# with an optional fraction, then optionally 'Z' or a +hh:mm / -hh:mm offset.
ISO_CREATED = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$"


def parsed_created(column: str) -> str:
    """SQL expression: a creation-date text parsed to a UTC timestamp, NULL when invalid."""
    def part(i: int) -> str:
        return f"regexp_extract({column}, '{ISO_CREATED}', {i})"

    full = (f"{part(1)} || 'T' || CASE WHEN {part(2)} = '' THEN '00:00' ELSE {part(2)} END"
            f" || CASE WHEN {part(3)} = '' THEN ':00' ELSE {part(3)} END"
            f" || CASE WHEN {part(4)} = '' THEN 'Z' ELSE {part(4)} END")
    return (f"CASE WHEN regexp_matches({column}, '{ISO_CREATED}') "
            f"THEN timezone('UTC', try_cast({full} AS TIMESTAMPTZ)) END")


DOCUMENT_DATES = f"""
SELECT doc_path, metadata['Creation-Date'] AS created_text,
       {parsed_created("metadata['Creation-Date']")} AS created
FROM report_docs
"""

# One row per doc_path: smallest source_path, then smallest created text (NULL last).
CLEAN_MANIFEST_ROWS = f"""
WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY doc_path) AS n_rows,
         row_number() OVER (PARTITION BY doc_path
                            ORDER BY source_path, created NULLS LAST, lang NULLS FIRST) AS rn
  FROM report_manifest
)
SELECT doc_path, source_path, lang,
       CASE WHEN lang = 'es' THEN 'es' ELSE 'other' END AS lang_bucket,
       {parsed_created("created")} AS created, n_rows
FROM ranked WHERE rn = 1
"""

CLEAN_MANIFEST = CLEAN_MANIFEST_ROWS

MANIFEST_GAPS = """
WITH per_path AS (SELECT doc_path, count(*) AS n FROM report_manifest GROUP BY doc_path),
copies AS (
  SELECT doc_path, count(*) AS c FROM report_manifest
  GROUP BY source_path, doc_path, lang, created
)
SELECT 'unlisted' AS issue, d.doc_path, 0::BIGINT AS n
FROM (SELECT DISTINCT doc_path FROM report_docs) d
WHERE d.doc_path NOT IN (SELECT doc_path FROM per_path WHERE doc_path IS NOT NULL)
UNION ALL
SELECT 'orphan', p.doc_path, p.n FROM per_path p
WHERE p.doc_path NOT IN (SELECT doc_path FROM report_docs)
UNION ALL
SELECT 'repeated', doc_path, max(c) FROM copies WHERE c >= 2 GROUP BY doc_path
"""

MANIFEST_WITH_TEXT = f"""
WITH clean AS ({CLEAN_MANIFEST_ROWS})
SELECT c.doc_path, c.source_path, c.lang, c.created, d.text, d.doc_path IS NOT NULL AS found
FROM clean c LEFT JOIN report_docs d ON c.doc_path = d.doc_path
"""

LANGUAGE_COUNTS = f"""
WITH clean AS ({CLEAN_MANIFEST_ROWS}),
buckets AS (SELECT * FROM (VALUES ('es'), ('other')) b(lang_bucket))
SELECT b.lang_bucket, count(c.doc_path) AS n_docs, count(c.created) AS n_dated
FROM buckets b LEFT JOIN clean c ON c.lang_bucket = b.lang_bucket
GROUP BY b.lang_bucket
"""

REBUILD_MANIFEST = """
SELECT doc_path, lang, coalesce(metadata['Creation-Date'], '') AS created FROM report_docs
"""

# Word tokens for language detection: runs of letters, numbers and '_', lower-cased.
DETECTED_LANGUAGE = r"""
WITH tokens AS (
  SELECT doc_path, lower(unnest(regexp_extract_all(text, '[\p{L}\p{N}_]+'))) AS word
  FROM report_docs
),
profile AS (SELECT DISTINCT lang, word, weight FROM lang_profiles),
per_lang AS (
  SELECT t.doc_path, p.lang, sum(p.weight) AS total, count(*) AS hits
  FROM tokens t JOIN profile p ON t.word = p.word
  GROUP BY t.doc_path, p.lang
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY doc_path ORDER BY total DESC, lang) AS rn
  FROM per_lang
)
SELECT d.doc_path, b.lang, coalesce(b.hits, 0)::BIGINT AS hits
FROM report_docs d LEFT JOIN best b ON d.doc_path = b.doc_path AND b.rn = 1
"""

DETECT_LANGUAGE = DETECTED_LANGUAGE

LANGUAGE_DETECTION_AGREEMENT = f"""
WITH detected AS ({DETECTED_LANGUAGE})
SELECT d.lang AS stored_lang, x.lang AS detected_lang, count(*) AS n_docs
FROM report_docs d JOIN detected x ON d.doc_path = x.doc_path
GROUP BY d.lang, x.lang
"""
