"""The corpus listing queries stated as plain SQL over the input tables.

Written for DuckDB over ``report_files`` and ``report_docs`` registered under their own
names; the tests compare them with ``corpus.py``.
"""

# The report formats, matched on the lower-cased path.
REPORT_EXTENSION = r"\.(pdf|txt|doc|docx|ppt|pptx)$"
CORPUS_PREFIX = "/data/informes/"

LISTED = rf"""
listed AS (
  SELECT path, regexp_extract(lower(path), '\.([^./]*)$', 1) AS ext, modification_time, length
  FROM report_files WHERE regexp_matches(lower(path), '{REPORT_EXTENSION}')
)"""

# Document keys: path after the corpus root, last extension of the file name removed, the
# file name (not the folders) with accents stripped from Latin letters.
KEYED = LISTED + rf""",
parts AS (
  SELECT path,
         CASE WHEN starts_with(path, '{CORPUS_PREFIX}')
              THEN substr(path, {len(CORPUS_PREFIX) + 1}) ELSE path END AS rel
  FROM listed
),
split AS (
  SELECT path, regexp_extract(rel, '^(.*)/[^/]*$', 1) AS folders,
         regexp_replace(regexp_extract(rel, '[^/]*$', 0), '\.[^.]*$', '') AS stem
  FROM parts
),
keyed AS (
  SELECT path,
         CASE WHEN folders = '' THEN strip_accents(stem)
              ELSE folders || '/' || strip_accents(stem) END AS doc_key
  FROM split
)"""

SCAN_CORPUS = f"WITH {LISTED} SELECT path, ext, modification_time, length FROM listed"

DOCUMENT_KEYS = f"""
WITH {KEYED}
SELECT path, doc_key, 'store/' || doc_key || '.json' AS doc_path FROM keyed
"""

NEW_REPORT_FILES = f"""
WITH {KEYED}
SELECT path, doc_key, 'store/' || doc_key || '.json' AS doc_path FROM keyed
WHERE 'store/' || doc_key || '.json' NOT IN (SELECT doc_path FROM report_docs)
"""
