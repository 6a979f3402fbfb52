"""Production settings shared by the queries and the corpus pipeline."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from demandloom.llm.labels import in_fold
from demandloom.llm.packing import pack_documents
from demandloom.llm.quality import QualityModel, fit_quality
from demandloom.llm.tables import DOCUMENTS, LABELS, read_corpus
from demandloom.llm.tokenizing import LibraryEncoder, resolve_tokenizer_path
from demandloom.llm.toxicity import ToxicityModel, fit_toxicity
from demandloom.sources.tables import Source, read_table


@dataclass(frozen=True)
class ClassifierSpec:
    """A classifier's label column, training function, held-out fold and decision threshold."""

    label: str
    fit: Callable[[DataFrame, DataFrame], QualityModel | ToxicityModel]
    held_out_fold: int
    folds: int
    threshold: float

    def held_out(self) -> Column:
        """Return a boolean column marking documents whose labels are held out from training for evaluation."""
        return in_fold(self.held_out_fold, self.folds)

    def training_labels(self, spark: SparkSession, source: Source) -> DataFrame:
        """Return ``doc_id`` and ``label`` for the labelled documents outside the held-out fold."""
        labels = read_table(spark, source, LABELS).filter(~self.held_out())
        return labels.select("doc_id", col(self.label).alias("label"))

    def fit_score(self, spark: SparkSession, source: Source) -> Column:
        """Train on the documents and labels in ``source`` and return a column that scores any table's ``text``."""
        return self.fit(
            read_corpus(spark, source, DOCUMENTS), self.training_labels(spark, source)
        ).score("text")


QUALITY_CLASSIFIER = ClassifierSpec(
    "quality", fit_quality, held_out_fold=0, folds=5, threshold=0.3
)
TOXICITY_CLASSIFIER = ClassifierSpec(
    "toxic", fit_toxicity, held_out_fold=1, folds=3, threshold=0.7
)


def pack_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build training sequences of at most 2048 tokens using the word-level vocabulary, with end-of-document id 1.

    Each sequence holds a single document chunk, so ``offset`` is always 0.
    """
    encoder = LibraryEncoder.load(
        docs.sparkSession, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    chunks = pack_documents(docs, encoder, end_id=1, max_length=2048, in_id_order=False)
    return chunks.withColumn("offset", lit(0).cast("long"))
