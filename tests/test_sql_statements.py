"""Each query with a plain-SQL statement of its result gives the same rows as that
statement run by DuckDB over the same tables."""

import datetime
import math
import os

import duckdb
import pytest

from reportpulse.plans import (corpus, corpus_sql, manifest, manifest_sql, phrases,
                               phrases_sql, sentiment, sentiment_sql, streams, text, text_sql,
                               topics, topics_sql)

CASES = {
    "scan_corpus": (corpus.scan_corpus, corpus_sql.SCAN_CORPUS),
    "document_keys": (corpus.document_keys, corpus_sql.DOCUMENT_KEYS),
    "new_report_files": (corpus.new_report_files, corpus_sql.NEW_REPORT_FILES),
    "document_dates": (manifest.document_dates, manifest_sql.DOCUMENT_DATES),
    "clean_manifest": (manifest.clean_manifest, manifest_sql.CLEAN_MANIFEST),
    "manifest_gaps": (manifest.manifest_gaps, manifest_sql.MANIFEST_GAPS),
    "manifest_with_text": (manifest.manifest_with_text, manifest_sql.MANIFEST_WITH_TEXT),
    "language_counts": (manifest.language_counts, manifest_sql.LANGUAGE_COUNTS),
    "rebuild_manifest": (manifest.rebuild_manifest, manifest_sql.REBUILD_MANIFEST),
    "detect_language": (manifest.detect_language, manifest_sql.DETECT_LANGUAGE),
    "language_detection_agreement": (manifest.language_detection_agreement,
                                     manifest_sql.LANGUAGE_DETECTION_AGREEMENT),
    "clean_text": (text.clean_text, text_sql.CLEAN_TEXT),
    "trim_text_edges": (text.trim_text_edges, text_sql.TRIM_TEXT_EDGES),
    "split_sentences": (text.split_sentences, text_sql.SPLIT_SENTENCES),
    "tokenize_sentences": (text.tokenize_sentences, text_sql.TOKENIZE_SENTENCES),
    "sentence_tokens": (text.sentence_tokens, text_sql.SENTENCE_TOKENS),
    "document_tokens": (text.document_tokens, text_sql.DOCUMENT_TOKENS),
    "document_bigrams": (text.document_bigrams, text_sql.DOCUMENT_BIGRAMS),
    "document_trigrams": (text.document_trigrams, text_sql.DOCUMENT_TRIGRAMS),
    "stopword_set": (text.stopword_set, text_sql.STOPWORD_SET),
    "lexicon_entries": (sentiment.lexicon_entries, sentiment_sql.LEXICON_ENTRIES),
    "sentence_lexicon_hits": (sentiment.sentence_lexicon_hits,
                              sentiment_sql.SENTENCE_LEXICON_HITS),
    "sentence_scores": (sentiment.sentence_scores, sentiment_sql.SENTENCE_SCORES),
    "document_scores": (sentiment.document_scores, sentiment_sql.DOCUMENT_SCORES),
    "score_reports": (sentiment.score_reports, sentiment_sql.SCORE_REPORTS),
    "document_polarity": (sentiment.document_polarity, sentiment_sql.DOCUMENT_POLARITY),
    "documents_in_period": (sentiment.documents_in_period, sentiment_sql.DOCUMENTS_IN_PERIOD),
    "period_polarity_documents": (sentiment.period_polarity_documents,
                                  sentiment_sql.PERIOD_POLARITY_DOCUMENTS),
    "monthly_sentiment_index": (sentiment.monthly_sentiment_index,
                                sentiment_sql.MONTHLY_SENTIMENT_INDEX),
    "monthly_index_2016": (sentiment.monthly_index_2016, sentiment_sql.MONTHLY_INDEX_2016),
    "index_revisions": (sentiment.index_revisions, sentiment_sql.INDEX_REVISIONS),
    "corpus_funnel": (sentiment.corpus_funnel, sentiment_sql.CORPUS_FUNNEL),
    "firm_monthly_index": (sentiment.firm_monthly_index, sentiment_sql.FIRM_MONTHLY_INDEX),
    "monthly_score_quantiles": (sentiment.monthly_score_quantiles,
                                sentiment_sql.MONTHLY_SCORE_QUANTILES),
    "lexicon_word_frequency_by_month": (sentiment.lexicon_word_frequency_by_month,
                                        sentiment_sql.LEXICON_WORD_FREQUENCY_BY_MONTH),
    "lexicon_candidates": (sentiment.lexicon_candidates, sentiment_sql.LEXICON_CANDIDATES),
    "stream_document_scores": (streams.stream_document_scores, sentiment_sql.SCORE_REPORTS),
    "stream_monthly_index": (streams.stream_monthly_index, sentiment_sql.MONTHLY_SENTIMENT_INDEX),
    "collocation_counts": (phrases.collocation_counts, phrases_sql.COLLOCATION_COUNTS),
    "level1_phrases": (phrases.level1_phrases, phrases_sql.LEVEL1_PHRASES),
    "merge_phrases": (phrases.merge_phrases, phrases_sql.MERGE_PHRASES),
    "learn_phrases": (phrases.learn_phrases, phrases_sql.LEARN_PHRASES),
    "phrased_sentences": (phrases.phrased_sentences, phrases_sql.PHRASED_SENTENCES),
    "phrased_document_tokens": (phrases.phrased_document_tokens,
                                phrases_sql.PHRASED_DOCUMENT_TOKENS),
    "top_phrases_by_polarity": (phrases.top_phrases_by_polarity,
                                phrases_sql.TOP_PHRASES_BY_POLARITY),
    "term_document_frequency": (topics.term_document_frequency,
                                topics_sql.TERM_DOCUMENT_FREQUENCY),
    "topic_vocabulary": (topics.topic_vocabulary, topics_sql.TOPIC_VOCABULARY),
    "bag_of_words": (topics.bag_of_words, topics_sql.BAG_OF_WORDS),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} is not present")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-len('.parquet')]} AS SELECT * FROM '{folder}/{f}'")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_its_sql(spark, tables, name):
    folder, con = tables
    job, statement = CASES[name]
    df = job(spark, folder)
    rel = con.sql(statement)
    assert rel.columns == df.columns
    expected = _rows(rel.fetchall())
    assert expected, "the statement must return rows for the comparison to mean something"
    got = _rows(tuple(r) for r in df.collect())
    assert got == expected
