"""Size-limited samples of labelled texts for training the classifiers."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, octet_length, xxhash64

from cellreel.llm.arrays import RaggedArray
from cellreel.llm.words import replace_invalid_utf8, select_texts_with_id, text_chunks
from cellreel.operators.joins import lookup_join
from cellreel.operators.ranking import with_running_totals
from cellreel.workspace import materialize

# Per-row overhead added to each text's length, so that a byte limit also bounds the row count.
ROW_BYTES = 128


def sample_per_class(docs: DataFrame, labels: DataFrame, max_bytes: int) -> DataFrame:
    """Sample up to ``max_bytes`` of untruncated texts per class in ``labels`` (doc_id, label).

    Returns ``text``, ``label``, ``draw`` (the hash that determines sampling order) and a ``weight``
    that restores the original class proportions. The sample does not depend on partitioning.
    Texts are deduplicated within each class, and null labels are dropped.
    """
    texts = select_texts_with_id(docs).withColumn("draw", xxhash64("text"))
    sizes = texts.select(
        "doc_id", "draw", (octet_length("text") + ROW_BYTES).alias("size")
    )
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    candidates = (
        sizes.where(col("size") <= max_bytes)
        .distinct()
        .join(valid_labels, "doc_id")
        .groupBy("label", "draw")
        .agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size"))
    )
    cumulative_sizes = with_running_totals(
        materialize(candidates, "labelled"), ["label"], ["draw"], {"used": col("size")}
    )
    weight = greatest(col("used_total") / max_bytes, lit(1.0)).alias("weight")
    selected = cumulative_sizes.where(col("used") <= max_bytes).select(
        "doc_id", "draw", "label", weight
    )
    sample = lookup_join(texts, materialize(selected, "sample"), ["doc_id", "draw"])
    return replace_invalid_utf8(sample.dropDuplicates(["label", "draw"]).drop("doc_id"))


def collect_binary_sample(
    docs: DataFrame, labels: DataFrame, max_bytes: int
) -> pa.Table:
    """Collect ``sample_per_class`` for labels 0 and 1 to the driver, in a deterministic order."""
    binary_labels = labels.select("doc_id", col("label").cast("int")).where(
        "label in (0, 1)"
    )
    sample = sample_per_class(docs, binary_labels, max_bytes).toArrow()
    return sample.sort_by([("draw", "ascending"), ("label", "ascending")])


def featurize_in_chunks(
    sample: pa.Table, featurize: Callable[[pa.Array], RaggedArray]
) -> RaggedArray:
    """Apply ``featurize`` to the sample's texts one chunk at a time, as the scoring tasks do."""
    chunks = [chunk["text"] for chunk in text_chunks(sample.to_batches())]
    features = [featurize(texts) for texts in chunks or [pa.array([], pa.string())]]
    sizes = np.concatenate([part.sizes for part in features])
    return RaggedArray.of_sizes(
        np.concatenate([part.values for part in features]), sizes
    )
