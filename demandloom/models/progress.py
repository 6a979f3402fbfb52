"""Checkpointing for distributed training, so that an interrupted job can resume.

Training on a distributed store takes hundreds of passes. Spark recovers from executor loss, but no state survives the
job itself. If ``spark.demandloom.progressDir`` is set, completed work is saved there, keyed by a checksum of its input
rows and settings. Checkpoints are never reused once the data has changed, and any number of jobs can share the
directory. Existing files are never modified or deleted.
"""

import hashlib
import json
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from itertools import takewhile

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from demandloom.kernels.ensembles import Ensemble, FittedTree, TreeStructure
from demandloom.models.store import Fit, Store
from demandloom.runtime import materialize, run_concurrently
from demandloom.sources.commits import CommitLog
from demandloom.sources.files import (
    OwnedDirectories,
    list_names,
    write_text_if_absent,
    read_text,
)

log = logging.getLogger(__name__)

PROGRESS_DIR_KEY = "spark.demandloom.progressDir"


class TreeCheckpointStore:
    """Checkpoint store for boosted models, with one small file per tree. Disabled if no progress directory is set.

    A tree does not depend on later trees or on the test rows, so checkpoints are also reused when a model is trained
    with more trees or predicts different rows.
    """

    def __init__(self, store: Store, fits: Sequence[Fit]):
        self._spark = store.blocks.sparkSession
        self._fits = fits
        self._folders = []
        if root := _get_progress_dir(self._spark):
            digests = store.digests(["is_train"])
            keys = (
                _hash_parts(
                    _checkpoint_key_parts(fit, digests[fit.view]),
                    replace(fit.settings, tree_cnt=0),
                )
                for fit in fits
            )
            self._folders = [f"{root}/trees-{key}" for key in keys]

    def models(self) -> list[Ensemble]:
        """Restore each fit's model from its checkpoints, stopping at the first missing tree."""
        models = [Ensemble(fit.view.mean) for fit in self._fits]

        def load_trees(fit_index: int) -> None:
            folder = self._folders[fit_index]
            expected_files = map(
                _tree_file_name, range(self._fits[fit_index].settings.tree_cnt)
            )
            for name in takewhile(
                set(list_names(self._spark, folder)).__contains__, expected_files
            ):
                models[fit_index].add(
                    *_deserialize_tree(read_text(self._spark, f"{folder}/{name}"))
                )

        run_concurrently(self._spark, load_trees, range(len(self._folders)))
        if tree_cnt := sum(len(model.trees) for model in models):
            log.info("%d models start from %d recorded trees", len(models), tree_cnt)
        return models

    def record(
        self, tree_indices: Mapping[int, int], trees: Mapping[int, FittedTree]
    ) -> None:
        """Checkpoint the latest tree of each given fit. Both mappings are keyed by fit index."""

        def save_tree(fit_index: int) -> None:
            path = (
                f"{self._folders[fit_index]}/{_tree_file_name(tree_indices[fit_index])}"
            )
            write_text_if_absent(self._spark, path, _serialize_tree(trees[fit_index]))

        if self._folders:
            run_concurrently(self._spark, save_tree, trees)


def load_or_compute_contributions(
    store: Store, trees: Iterable[tuple[Fit, int]], contributions: DataFrame
) -> DataFrame:
    """Return the subtree forecast contributions of the given forest trees, reusing a checkpoint if one exists."""
    spark = contributions.sparkSession
    if not (root := _get_progress_dir(spark)):
        return materialize(contributions)
    digests = store.digests()
    key_parts = [
        (
            _checkpoint_key_parts(fit, digests[fit.view]),
            fit.settings,
            fit.view.problem_no,
            fit.trial_no,
            tree_no,
        )
        for fit, tree_no in trees
    ]
    commit_log = CommitLog(
        spark, f"{root}/shares-{_hash_parts(key_parts, store.shard_rows)}"
    )
    if not (checkpoint := commit_log.read()):
        output_dir = OwnedDirectories(spark).create(commit_log.folder, "rows-")
        contributions.write.mode("append").parquet(output_dir)
        checkpoint = commit_log.commit(
            lambda _: {"folder": output_dir.rpartition("/")[2]}
        )
    return spark.read.schema(contributions.schema).parquet(
        f"{commit_log.folder}/{checkpoint['folder']}"
    )


def _get_progress_dir(spark: SparkSession) -> str:
    return spark.conf.get(PROGRESS_DIR_KEY, "").rstrip("/")


def _checkpoint_key_parts(fit: Fit, digest: str) -> tuple:
    return digest, fit.view.width, fit.view.mean, fit.view.unit


def _hash_parts(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]


def _tree_file_name(tree_no: int) -> str:
    return f"{tree_no:06d}.json"


def _serialize_tree(fitted: FittedTree) -> str:
    arrays = fitted.tree._asdict() | {
        "values": fitted.values,
        "row_cnts": fitted.row_cnts,
    }
    return json.dumps({name: values.tolist() for name, values in arrays.items()})


def _deserialize_tree(text: str) -> FittedTree:
    arrays = json.loads(text)
    tree = TreeStructure(
        *(np.array(arrays[name], np.int32) for name in TreeStructure._fields)
    )
    return FittedTree(
        tree,
        np.array(arrays["values"], np.float64),
        np.array(arrays["row_cnts"], np.int64),
    )
