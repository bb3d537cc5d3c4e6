"""Physical-plan checks: the scoring path stays in the JVM, filters reach the scans, and
the text pipeline is evaluated once per document."""

import os

import pytest

from reportpulse.operators import corpus as C
from reportpulse.operators import sentences as S
from reportpulse.plans import sentiment as SP
from reportpulse.plans import text as TP
from reportpulse.plans.context import Corpus


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def corpus(spark, data_dir):
    return Corpus(spark, os.path.join(data_dir, "sf0.001"))


def test_scoring_runs_no_python_and_pushes_the_language_filter(corpus, capsys):
    plan = plan_of(SP.with_scores(corpus, corpus.target_manifest(dated=True)), capsys)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "EqualTo(lang,es)" in plan


def test_unselected_texts_are_dropped_where_they_are_read(corpus, capsys):
    plan = plan_of(SP.with_scores(corpus, corpus.target_manifest(dated=True)), capsys)
    assert plan.count("BroadcastHashJoin LeftSemi BuildRight") == 1
    steps = [s for s in plan.split("\n\n") if any(
        line.startswith("Input") and "text#" in line for line in s.splitlines())]
    assert steps and not any("BroadcastExchange" in s or "SortMergeJoin" in s for s in steps)


def test_stored_sentences_are_read_without_the_texts(corpus, capsys):
    reports = corpus.target_manifest(dated=True).select("doc_path")
    assert "text#" not in plan_of(corpus.with_sentences(reports), capsys)


def test_sentence_rows_do_not_filter_on_the_text_pipeline(corpus, capsys):
    for df in (S.sentence_tokens(corpus.docs, corpus.rules),
               S.split_sentences(corpus.docs, corpus.rules),
               S.document_ngrams(S.document_tokens(corpus.docs, corpus.rules), 2)):
        plan = plan_of(df, capsys)
        filters = [line for line in plan.splitlines() if line.startswith("Condition")]
        assert not any("regexp" in line for line in filters), filters


def test_only_cleaning_replaces_by_pattern(corpus, capsys):
    plan = plan_of(S.document_tokens(corpus.docs, corpus.rules), capsys)
    assert plan.count("regexp_replace(") == 2


def test_reads_prune_columns(spark, data_dir, capsys):
    plan = plan_of(TP.clean_text(spark, os.path.join(data_dir, "sf0.001")), capsys)
    assert "ReadSchema: struct<doc_path:string,text:string>" in plan
    scores = SP.score_reports(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_of(scores.where("score > 0").select("doc_path"), capsys)
    assert "GreaterThan(score,0.0)" in plan and "text" not in plan.split("ReadSchema:")[1]


def test_incremental_step_does_not_shuffle_the_store(spark, capsys):
    keyed = spark.createDataFrame([("/d/a.txt", "f/a", "store/f/a.json")],
                                  "path string, doc_key string, doc_path string")
    stored = spark.range(1000).selectExpr("concat('store/f/', id, '.json') AS doc_path")
    plan = plan_of(C.new_files(keyed, stored), capsys)
    assert "BroadcastHashJoin" in plan
    exchanges = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning")]
    assert not exchanges, exchanges
    assert C.new_files(keyed, stored).count() == 1
