import numpy as np
import pytest
from pyspark.sql import functions as F

from pactmill import settings
from pactmill.learning import clause_types, contract_types, word_vectors
from pactmill.learning.calibration import with_calibrated_confidence
from pactmill.operators.embedding import embed_text
from pactmill.plans.models import train_clause_types, train_contract_types
from pactmill.queries import models
from pactmill.sources import tables
from pactmill.sources.inputs import read_table
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.tables import make_df, read_rows


def test_clause_classifier_accuracy_on_holdout_set(spark, data_dir, warehouse):
    result = models.learn_clause_types(spark, data_dir, warehouse.location)
    rows = {row.element_id: row for row in result.collect()}
    texts = {
        r["element_id"]: r["content_text"]
        for r in read_rows(data_dir, "contract_elements")
    }
    labels = read_rows(data_dir, "clause_labels")
    holdout_ids = {label["element_id"] for label in labels if label["holdout"]} & set(
        rows
    )
    assert set(rows) == {
        key for key, text in texts.items() if (text or "").encode().strip()
    }
    assert holdout_ids == {key for key, row in rows.items() if row.held_out}

    prediction_by_text = {}
    for key, row in rows.items():
        assert (
            prediction_by_text.setdefault(texts[key], row[2:]) == row[2:]
            and 0 < row.probability <= 1
        )
    is_correct = [
        rows[label["element_id"]].predicted_type == label["clause_type"]
        for label in labels
        if label["element_id"] in holdout_ids and label["clause_type"] is not None
    ]
    assert len(is_correct) >= 100 and np.mean(is_correct) >= 0.88
    metrics = collect_sorted_rows(
        warehouse.read(tables.CLAUSE_TYPE_ACCURACY), "tested", "correct"
    )
    assert metrics == [(len(is_correct), sum(is_correct))]


def test_training_excludes_all_labels_of_holdout_elements(spark, odd_dir):
    elements = read_table(spark, odd_dir, "contract_elements")
    labels = read_table(spark, odd_dir, "clause_labels")
    assert dict(
        collect_sorted_rows(clause_types.train(elements, labels), "label", "examples")
    ) == {"Other": 1, "custody": 1, "other": 1, "payment": 2, "season": 1}


def test_predictions_are_null_without_training_labels(spark, odd_dir):
    elements = read_table(spark, odd_dir, "contract_elements")
    model = clause_types.train(elements, make_df(spark, "clause_labels", []))
    predictions = clause_types.predict(elements, model)
    assert set(collect_sorted_rows(predictions, "predicted_type", "probability")) == {
        (None, None)
    }


def test_contract_classifier_is_accurate_without_label_leakage(
    spark, data_dir, warehouse
):
    result = models.learn_contract_types(spark, data_dir, warehouse.location).collect()
    labelled_rows = [row for row in result if row.known_type]
    assert {row.predicted_type for row in result} <= {
        row.known_type for row in labelled_rows
    }
    accuracy = np.mean([row.predicted_type == row.known_type for row in labelled_rows])
    assert len(labelled_rows) >= 100 and accuracy >= 0.88
    assert warehouse.read(
        tables.CONTRACT_TYPE_ACCURACY
    ).first().accuracy == pytest.approx(accuracy)

    is_target = F.col("path") == labelled_rows[0].path
    fields = F.col("extracted_fields")
    relabelled_df = read_table(spark, data_dir, "contract_elements").withColumn(
        "extracted_fields",
        F.when(
            is_target, fields.withField("contract_type", F.lit("Unheard"))
        ).otherwise(fields),
    )
    prediction = train_contract_types(relabelled_df, warehouse).where(is_target).first()
    assert (prediction.known_type, prediction.predicted_type) == (
        "unheard",
        labelled_rows[0].predicted_type,
    )


def test_classifiers_support_two_hundred_classes(spark, warehouse):
    elements = [
        {
            "element_id": n,
            "path": f"contract {n}",
            "confidence_score": 0.9,
            "content_text": f"stock wording with term{n % 200} and notion{n % 200}",
            "extracted_fields": {"contract_type": f"type {n % 200}"},
        }
        for n in range(2_000)
    ]
    labels = [
        {"element_id": n, "clause_type": f"type {n % 200}", "holdout": n < 400}
        for n in range(2_000)
    ]
    elements = make_df(spark, "contract_elements", elements)
    multi_block_df = train_clause_types(
        elements, make_df(spark, "clause_labels", labels), warehouse
    )
    train_contract_types(elements, warehouse)
    assert collect_sorted_rows(warehouse.read(tables.CLAUSE_TYPE_ACCURACY)) == [
        (400, 400, 1.0)
    ]
    assert collect_sorted_rows(warehouse.read(tables.CONTRACT_TYPE_ACCURACY)) == [
        (2_000, 2_000, 1.0)
    ]

    spark.conf.set(settings.LABELS_PER_BLOCK.key, 200)
    single_block_df = clause_types.predict(
        elements, warehouse.read(tables.CLAUSE_TYPE_MODEL)
    )
    spark.conf.unset(settings.LABELS_PER_BLOCK.key)
    assert_same_rows(multi_block_df.drop("held_out"), single_block_df)


def test_saved_model_classifies_new_contracts(spark, data_dir, small_dir, warehouse):
    models.learn_contract_types(spark, data_dir, warehouse.location)
    new_elements = read_table(spark, small_dir, "contract_elements")
    known_types = contract_types.get_known_types(new_elements)
    model = warehouse.read(tables.CONTRACT_TYPE_MODEL)
    clauses = contract_types.get_labelled_clauses(new_elements, known_types).drop(
        "label"
    )
    predictions = known_types.join(
        contract_types.predict(clauses, model, cross_fitted=False), "path"
    )
    assert contract_types.out_of_fold_accuracy(predictions).first().accuracy >= 0.8


def test_known_types_ignore_whitespace_case_and_duplicates(spark, odd_dir):
    assert dict(
        collect_sorted_rows(
            models.learn_contract_types(spark, odd_dir), "path", "known_type"
        )
    ) == {
        "/ends/": "lease",
        "2020/a/x.pdf": "lease",
        "2020/b/y.pdf": "lease",
        "2020/nan/x.pdf": "lease",
        "no_slash": "unknown",
    }


def test_saved_calibration_applies_to_new_scores(spark, odd_dir, warehouse):
    models.calibrate_confidence(spark, odd_dir, warehouse.location)
    scores = [0.0, 0.49, 0.5, 0.85, 0.9, 1.0, 1.1, None, float("nan")]
    new_rows = [
        {"element_id": n, "confidence_score": score} for n, score in enumerate(scores)
    ]
    calibrated_df = with_calibrated_confidence(
        make_df(spark, "contract_elements", new_rows),
        warehouse.read(tables.CALIBRATION),
    )
    actual = [
        value
        for _, value in collect_sorted_rows(calibrated_df, "element_id", "calibrated")
    ]
    assert actual == [0, 0, 0.6, 0.6, 1, 1, None, None, None]


def test_fine_grained_calibration_is_applied_exactly(spark):
    mapping_df = spark.range(30_000).selectExpr(
        "pow(id / 30000, 3) AS confidence_score", "sqrt(id / 30000) AS calibrated"
    )
    calibrated_df = with_calibrated_confidence(
        mapping_df.toDF("confidence_score", "saved"), mapping_df
    )
    assert calibrated_df.where("calibrated = saved").count() == 30_000


def test_calibration_can_change_contract_risk_tier(spark, odd_dir):
    tiers = {
        row[0]: row[1:]
        for row in collect_sorted_rows(models.calibrated_risk_tiers(spark, odd_dir))
    }
    assert tiers["/ends/"] == (3, "LOW", pytest.approx(0.6), pytest.approx(1.2), "HIGH")
    assert tiers["no_slash"] == (4, "LOW", 1.0, 0.0, "LOW")
    assert tiers["2020/nan/x.pdf"] == (1, "LOW", None, None, None)


def test_learned_embeddings_cluster_by_clause_type(spark, data_dir, warehouse):
    result = models.learn_clause_embedder(spark, data_dir, warehouse.location)
    vectors = {key: np.array(vector) for key, vector in result.collect()}
    norms = np.linalg.norm(np.array(list(vectors.values())).reshape(-1, 32), axis=1)
    assert np.all((norms == 0) | np.isclose(norms, 1, atol=1e-5))

    types = {}
    for label in sorted(
        read_rows(data_dir, "clause_labels"), key=lambda row: row["label_id"]
    ):
        if label["element_id"] in vectors and label["clause_type"] is not None:
            types.setdefault(label["element_id"], label["clause_type"])
    embedded_ids = [key for key in sorted(types) if vectors[key].any()]
    matrix = np.array([vectors[key] for key in embedded_ids])
    cosines = np.round(matrix @ matrix.T, 6) - 3 * np.eye(len(embedded_ids))
    hits = sum(
        types[key] == types[embedded_ids[nearest]]
        for key, nearest in zip(embedded_ids, cosines.argmax(1))
    )
    assert len(types) >= 500 and hits / len(types) >= 0.82
    metrics = warehouse.read(tables.EMBEDDING_ACCURACY).first()
    assert metrics.tested == len(types) and metrics.correct == pytest.approx(
        hits, rel=0.02
    )


def test_rare_words_in_large_vocabulary_have_embeddings(spark):
    texts = spark.range(24_000).selectExpr(
        "id AS element_id",
        "if(id % 2 = 0, 'stock wording kind' || id % 50, 'rare' || id) AS text",
    )
    embedded_df = embed_text(
        texts, "text", word_vectors.load_embedder(word_vectors.train(texts))
    )
    assert embedded_df.where("embedding IS NULL").isEmpty()


def test_saved_embedder_encodes_questions_and_clauses_consistently(
    spark, odd_dir, warehouse
):
    clause_embeddings = models.learn_clause_embedder(spark, odd_dir, warehouse.location)
    embedder = word_vectors.load_embedder(warehouse.read(tables.WORD_VECTORS))
    questions = spark.createDataFrame(
        [(7, "PAY THE Fees"), (8, "zzz")], "element_id long, text string"
    )
    question_embeddings = embed_text(questions, "text", embedder).select(
        "element_id", "embedding"
    )
    assert_same_rows(
        question_embeddings.where("embedding IS NOT NULL"),
        clause_embeddings.where("element_id = 7"),
    )
