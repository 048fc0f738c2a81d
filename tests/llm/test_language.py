"""Test language identification on held-out data and against an unhashed naive Bayes reference."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from eventloom.llm import language, queries
from eventloom.llm.language import fit_language_model, filter_by_language_score
from tests.llm.support import make_corpus_df, read_table_rows, with_conflicting_columns
from tests.support import make_df, collect_dicts, collect_sorted_tuples

LABELLED_SCHEMA = "lang string, text string"
SAMPLES = [
    ("en", "The cat sat there"),
    ("en", "that hat"),
    ("fr", "le chat était là, hélas"),
]


def predict_languages(spark, model, texts):
    docs = make_corpus_df(spark, texts).select(
        "doc_id", model.predict(spark, "text").alias("guess")
    )
    return [row[1:] for row in collect_sorted_tuples(docs, "doc_id", "guess.*")]


def ngrams(text):
    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    grams = [
        f" {word} "[start : start + n]
        for word in words
        for n in (1, 2, 3, 4)
        for start in range(len(word) + 3 - n)
    ]
    return [gram for gram in grams if gram != " "]


def test_scores_match_multinomial_naive_bayes_posteriors(spark):
    counts = {
        lang: Counter(ngrams(" ".join(t for label, t in SAMPLES if label == lang)))
        for lang in ("en", "fr")
    }
    vocabulary = set(counts["en"] + counts["fr"])
    texts = ["at", "CHAT-s", "hé", "zzz"]
    model = fit_language_model(
        make_df(spark, [*SAMPLES, (None, "zzz")], LABELLED_SCHEMA), 20, smoothing=2
    )
    for text, prediction in zip(
        texts, predict_languages(spark, model, texts), strict=True
    ):
        joint = {
            lang: prior
            * math.prod(
                (counts[lang][gram] + 2) / (counts[lang].total() + 2 * len(vocabulary))
                for gram in ngrams(text)
                if gram in vocabulary
            )
            for lang, prior in (("en", 2), ("fr", 1))
        }
        best = max(joint, key=joint.get)
        assert prediction == (
            best,
            pytest.approx(joint[best] / sum(joint.values()), rel=1e-5),
        )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(spark):
    model = fit_language_model(make_df(spark, SAMPLES, LABELLED_SCHEMA))
    texts = [None, "", "12 + 3 😀 ́", "there " * 200_000 + "était " * 600_000]
    assert predict_languages(spark, model, texts) == [*[("und", 0.0)] * 3, ("fr", 1.0)]


def test_ties_break_alphabetically_and_untrained_model_predicts_undetermined(spark):
    tied_model = fit_language_model(
        make_df(
            spark, [("b", "x"), ("a", "x"), ("b", None), ("a", "")], LABELLED_SCHEMA
        )
    )
    assert predict_languages(spark, tied_model, ["x"]) == [("a", 0.5)]
    assert predict_languages(spark, tied_model, []) == []
    assert predict_languages(
        spark, fit_language_model(make_df(spark, [], LABELLED_SCHEMA)), ["x"]
    ) == [("und", 0.0)]


def test_filter_drops_unidentified_rows_and_preserves_columns(spark):
    model = fit_language_model(
        with_conflicting_columns(make_df(spark, SAMPLES[1:], LABELLED_SCHEMA))
    )
    docs = with_conflicting_columns(
        make_corpus_df(spark, ["that hat", "that hat", None, "404", "жжж"])
    )
    assert collect_sorted_tuples(
        filter_by_language_score(docs, model)
    ) == collect_sorted_tuples(docs.where("doc_id < 2"))


def test_raises_when_model_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_MODEL_WEIGHTS", 2**17)
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(make_df(spark, SAMPLES, LABELLED_SCHEMA))


def test_held_out_documents_are_identified_without_their_labels(
    spark, shop_data, tmp_path
):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(shop_data, "documents")
    }
    held_out = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    masked_lang = when(col("doc_id").isin(held_out), "hidden").otherwise(col("lang"))
    docs = queries.read_corpus_table(spark, shop_data, "documents")
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = collect_dicts(
        queries.document_languages(spark, str(tmp_path)).where("held_out")
    )
    assert sorted(row["doc_id"] for row in predictions) == sorted(held_out)
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in predictions
    ) >= 0.98 * len(predictions)
