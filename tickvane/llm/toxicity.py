"""Score toxicity with a classifier chain (Read et al., "Classifier chains for multi-label classification", 2011).

Each category has a logistic regression model over the text features and the probabilities of the preceding categories.
Training uses out-of-fold probabilities, so later models rely on them only to the extent that they generalise to new
text. Spark builds a bounded training sample and performs feature selection; scoring is a single pass with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickvane.llm.frames import (
    bounded_sample,
    map_texts,
    pack_rows,
    unpack_rows,
    with_struct_fields,
)
from tickvane.llm.linear import LogisticModel, SparseRows, fit_logistic
from tickvane.llm.text_features import NUM_STYLE_FEATURES, extract_text_features
from tickvane.session import materialize

DEFAULT_THRESHOLD = 0.5

# Sentinel held-out fold for models that are fitted on all rows.
_NO_FOLD = -1


@dataclass(frozen=True)
class ChainSettings:
    """Training settings for a classifier chain.

    Training uses at most ``training_rows`` labelled documents and ``terms_per_category`` terms per model; together
    these bound the data collected to the driver. A term is selected only if the log-likelihood ratio of its association
    with the category is at least ``min_evidence``, because long non-toxic texts contain many spuriously correlated terms.
    """

    training_rows: int = 20_000
    terms_per_category: int = 2048
    min_evidence: float = 8.0
    folds: int = 5
    penalty: float = 0.1


class ClassifierChain(NamedTuple):
    """One model per category, using the sorted ``vocabulary``, style features and preceding categories as inputs."""

    vocabulary: np.ndarray
    links: dict[str, LogisticModel]

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return probabilities with one row per text and one column per category. Texts with no words get all zeros."""
        extracted = extract_text_features(texts)
        vocab_size = len(self.vocabulary)
        columns = np.searchsorted(self.vocabulary, extracted.terms)
        term_matrix = SparseRows(
            extracted.rows, columns, np.log1p(extracted.counts), len(texts), vocab_size
        )
        features = term_matrix.only(
            np.r_[self.vocabulary, -1][columns] == extracted.terms
        ).beside(extracted.style)
        category_probs = []
        for model in self.links.values():
            category_probs.append(model.probabilities(features))
            features = features.beside(category_probs[-1][:, None])
        return (
            np.column_stack(category_probs)
            * (np.bincount(extracted.rows, minlength=len(texts)) > 0)[:, None]
        )


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
) -> ClassifierChain:
    """Fit a chain over ``categories`` in the given order. ``labels`` has ``doc_id`` and a 0/1 column per category.

    A null label excludes the row from that category only, and conflicting labels resolve to 1. Labels with no matching
    document and documents with no words are ignored; duplicate texts count once. A category with no positive examples
    (for example, when the inputs are empty) always gets probability 0.
    """
    targets = [f"target_{i}" for i in range(len(categories))]
    examples = _build_training_examples(
        docs, labels, dict(zip(targets, categories, strict=True)), settings
    )
    rows = (
        examples.drop("terms", "counts")
        .toArrow()
        .sort_by([(name, "ascending") for name in ("family", *targets)])
    )
    # Near-duplicates share a family and therefore a fold, which prevents leakage between folds.
    folds = rows["family"].to_numpy() % settings.folds
    fit_keys = [
        (target, fold) for target in targets[:-1] for fold in range(settings.folds)
    ]
    fit_keys += [(target, _NO_FOLD) for target in targets]
    train_labels = {
        (target, fold): np.where(folds == fold, np.nan, rows[target].to_numpy())
        for target, fold in fit_keys
    }
    selected_terms = _select_discriminative_terms(
        examples, rows["size"].to_numpy(), train_labels, settings
    )
    vocabulary = np.unique(np.concatenate(list(selected_terms.values())))
    term_matrix = _build_term_matrix(examples, rows["example"].to_numpy(), vocabulary)

    def fit_model(target: str, fold: int, dense: np.ndarray) -> LogisticModel:
        term_features = term_matrix.only(
            np.isin(vocabulary, selected_terms[target, fold])[term_matrix.columns]
        )
        return fit_logistic(
            term_features.beside(dense), train_labels[target, fold], settings.penalty
        )

    models, dense = {}, np.array(rows["style"].to_pylist()).reshape(
        -1, NUM_STYLE_FEATURES
    )
    for category, target in zip(categories, targets, strict=True):
        models[category] = fit_model(target, _NO_FOLD, dense)
        if len(models) < len(categories):
            oof_probs = np.zeros(len(rows))
            for fold in range(settings.folds):
                oof_probs[folds == fold] = fit_model(target, fold, dense).probabilities(
                    term_matrix.beside(dense)
                )[folds == fold]
            dense = np.column_stack([dense, oof_probs])
    return ClassifierChain(vocabulary, models)


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a ``p_<category>`` column per category, scored on the full ``text``. Texts that are null or have no words get 0."""
    schema = ", ".join(f"`p_{category}` double" for category in chain.links)
    return with_struct_fields(
        docs,
        map_texts(
            lambda texts: list(map(tuple, chain.probabilities(texts))), schema, "text"
        ),
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    rejected_categories: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that score below ``threshold`` in all ``rejected_categories``."""
    scored_df = score_toxicity(pack_rows(docs, text=F.col("text")), chain)
    return unpack_rows(
        reduce(
            DataFrame.where,
            (F.col(f"`p_{name}`") < threshold for name in rejected_categories),
            scored_df,
        )
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, targets: dict[str, str], settings: ChainSettings
) -> DataFrame:
    """Return the training sample's features and labels, deduplicated by near-duplicate family and label combination."""

    def extract_feature_rows(texts: list[bytes]) -> list[tuple]:
        extracted = extract_text_features(texts)
        offsets = np.searchsorted(extracted.rows, np.arange(1, len(texts)))
        terms_and_counts = (
            np.split(extracted.terms, offsets),
            np.split(extracted.counts.astype(np.int32), offsets),
        )
        return list(
            zip(*terms_and_counts, extracted.style, extracted.families, strict=True)
        )

    label_aggs = [
        F.max((F.col(name).cast("int") > 0).cast("double")).alias(target)
        for target, name in targets.items()
    ]
    matched_labels_df = (
        labels.groupBy("doc_id")
        .agg(*label_aggs)
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample_df = bounded_sample(
        materialize(matched_labels_df), ["doc_id"], settings.training_rows
    )
    schema = (
        "terms array<bigint>, counts array<int>, style array<double>, family bigint"
    )
    labelled_df = docs.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    features_df = with_struct_fields(
        labelled_df, map_texts(extract_feature_rows, schema, "text")
    ).where(F.size("terms") > 0)
    first_doc = F.min(F.struct("doc_id", "terms", "counts", "style")).alias("first")
    deduped_df = (
        features_df.groupBy("family", *targets)
        .agg(first_doc)
        .select("family", *targets, "first.*")
        .drop("doc_id")
    )
    return materialize(
        deduped_df.withColumns(
            {"size": F.size("terms"), "example": F.monotonically_increasing_id()}
        )
    )


def _select_discriminative_terms(
    examples: DataFrame,
    doc_sizes: np.ndarray,
    train_labels: dict[tuple[str, int], np.ndarray],
    settings: ChainSettings,
) -> dict[tuple[str, int], np.ndarray]:
    """For each target and held-out fold, select the terms most associated with positive labels in the training folds."""
    llr_exprs = []
    for (target, fold), labels in train_labels.items():
        # Expected positive rate of an uninformative term, weighted by size because long documents contain more terms.
        base_rate = float(doc_sizes[labels == 1].sum() + 1) / float(
            doc_sizes[~np.isnan(labels)].sum() + 2
        )
        positives, negatives = (
            F.count_if((F.col(target) == label) & (F.col("fold") != fold))
            for label in (1, 0)
        )
        llr = sum(
            F.when(
                count > 0,
                count * F.log(count / (expected_rate * (positives + negatives))),
            ).otherwise(0)
            for count, expected_rate in (
                (positives, base_rate),
                (negatives, 1 - base_rate),
            )
        )
        llr_exprs.append(F.when(positives > base_rate * (positives + negatives), llr))
    targets = dict.fromkeys(target for target, _ in train_labels)
    rank = F.row_number().over(
        Window.partitionBy("fit").orderBy(F.desc("evidence"), "term")
    )
    top_terms = (
        examples.select(
            F.explode("terms").alias("term"),
            F.pmod("family", settings.folds).alias("fold"),
            *targets,
        )
        .groupBy("term")
        .agg(F.array(*llr_exprs).alias("evidence"))
        .select("term", F.posexplode("evidence").alias("fit", "evidence"))
        .where(F.col("evidence") >= settings.min_evidence)
        .withColumn("place", rank)
        .where(F.col("place") <= settings.terms_per_category)
        .toArrow()
    )
    return {
        key: top_terms["term"].to_numpy()[top_terms["fit"].to_numpy() == i]
        for i, key in enumerate(train_labels)
    }


def _build_term_matrix(
    examples: DataFrame, example_ids: np.ndarray, vocabulary: np.ndarray
) -> SparseRows:
    """Build a sparse matrix of log-scaled vocabulary term counts, with rows in the order of ``example_ids``."""
    vocab_lookup = pa.table(
        {"terms": vocabulary, "column": np.arange(len(vocabulary), dtype=np.int32)}
    )
    entries = (
        examples.select("example", F.inline(F.arrays_zip("terms", "counts")))
        .join(F.broadcast(examples.sparkSession.createDataFrame(vocab_lookup)), "terms")
        .select("example", "column", "counts")
        .toArrow()
    )
    ids, columns, counts = (column.to_numpy() for column in entries.columns)
    id_order = np.argsort(example_ids)
    rows = id_order[np.searchsorted(example_ids, ids, sorter=id_order)]
    order = np.lexsort((columns, rows))
    return SparseRows(
        rows[order],
        columns[order],
        np.log1p(counts[order]),
        len(example_ids),
        len(vocabulary),
    )
