"""Training jobs that save a model, run inference with the saved model and record its accuracy."""

from pyspark.sql import DataFrame

from pactmill.learning import calibration, clause_types, contract_types, word_vectors
from pactmill.sources import tables
from pactmill.sources.scratch import checkpoint, stage
from pactmill.sources.warehouse import Warehouse


def train_clause_types(
    elements: DataFrame, labels: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Train the clause type classifier on the labels, and return each element's predicted type."""
    model = warehouse.replace(
        tables.CLAUSE_TYPE_MODEL, clause_types.train(elements, labels)
    )
    predictions = clause_types.mark_held_out(
        clause_types.predict(elements, model), labels
    )
    predictions = warehouse.replace(tables.CLAUSE_TYPES, predictions)
    warehouse.replace(
        tables.CLAUSE_TYPE_ACCURACY, clause_types.held_out_accuracy(predictions, labels)
    )
    return predictions


def train_contract_types(elements: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train a classifier on clause text, and return each contract's known and predicted type."""
    known_types = stage(contract_types.get_known_types(elements))
    clauses = checkpoint(contract_types.get_labelled_clauses(elements, known_types))
    model = warehouse.replace(tables.CONTRACT_TYPE_MODEL, contract_types.train(clauses))
    predictions = known_types.join(
        contract_types.predict(clauses, model), "path", "left"
    )
    predictions = warehouse.replace(tables.CONTRACT_TYPES, predictions)
    accuracy = contract_types.out_of_fold_accuracy(predictions)
    warehouse.replace(tables.CONTRACT_TYPE_ACCURACY, accuracy)
    return predictions


def train_calibration(
    elements: DataFrame, labels: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Fit and return the mapping from reported confidence to calibrated probability."""
    return warehouse.replace(
        tables.CALIBRATION, calibration.fit_calibration(elements, labels)
    )


def train_embedder(
    elements: DataFrame, labels: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Train unsupervised word vectors, and return each element's embedding.

    The labels are used only for evaluation.
    """
    texts = checkpoint(word_vectors.select_texts_with_letters(elements))
    model = warehouse.replace(tables.WORD_VECTORS, word_vectors.train(texts))
    embeddings = word_vectors.embed_texts(texts, word_vectors.load_embedder(model))
    embeddings = warehouse.replace(tables.LEARNED_EMBEDDINGS, embeddings)
    agreement = word_vectors.neighbour_agreement(embeddings, labels)
    warehouse.replace(tables.EMBEDDING_ACCURACY, agreement)
    return embeddings
