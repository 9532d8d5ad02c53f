"""Out-of-bag (OOB) evaluation: score each training sample with the trees that did not sample it.

Bootstrap membership is derived from the tree's seed and the sample ID, so bootstrap samples are
never materialized. Each sample is shuffled once per host that it is routed to, not once per tree.
Shared top levels (the crown) are fitted on every sample, but their nodes are so large that the
leakage from any single sample is negligible.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.models.trees.binning import bin_matrix
from foldwise.models.trees.finished import GrownPlot
from foldwise.models.trees.forest import Forest, winner
from foldwise.models.trees.nodes import draws
from foldwise.operators.batches import (
    to_matrix,
    as_vectors,
    splitmix64,
    sum_over_batches,
)
from foldwise.session import materialize, parallelism, create_local_df

ALL_SCOPE = "all"

# Features are permuted within random blocks of about this many samples.
_PERMUTATION_BLOCK_ROWS = 256
_NO_VOTE = -1


@dataclass(frozen=True)
class OutOfBagEvaluator:
    """Computes OOB metrics for a forest from its ``n_rows`` training rows.

    ``rows`` holds the materialized ``sample_id, bins, label``. Metrics are reported per *scope*:
    either all samples, or the samples of one class, identified by the class name.
    """

    forest: Forest
    rows: DataFrame
    n_rows: int

    @classmethod
    def of(cls, forest: Forest, train_df: DataFrame) -> OutOfBagEvaluator:
        """Create an evaluator by binning the samples that ``forest`` was trained on."""
        samples_df = train_df.select("sample_id", "diagnosis", "features")
        n_rows = train_df.count()
        binned_df = forest.binning.training_rows(samples_df, forest.classes, n_rows)
        return cls(forest, materialize(binned_df), n_rows)

    def predictions(self) -> DataFrame:
        """Return ``sample_id, diagnosis, n_judges, votes, predicted`` for each sample.

        ``n_judges`` is the number of OOB trees and ``votes`` is their vote count per class. Ties
        go to the first class. The prediction is null for a sample that is in-bag for every tree.
        """
        classes = list(self.forest.classes)
        tree_votes = F.col("ballots")
        class_votes = F.transform(
            F.lit(classes),
            lambda _, label: F.size(F.filter(tree_votes, lambda vote: vote == label)),
        )
        n_oob_trees = F.size(F.array_remove(tree_votes, _NO_VOTE))
        return self._ballots.withColumns(
            {"n_judges": n_oob_trees, "votes": class_votes}
        ).select(
            "sample_id",
            F.get(F.lit(classes), "label").alias("diagnosis"),
            *("n_judges", "votes"),
            F.when(F.col("n_judges") > 0, winner(classes, F.col("votes"))).alias(
                "predicted"
            ),
        )

    def error_curve(self) -> DataFrame:
        """Return ``scope, n_trees, n_samples, n_judged, oob_error`` as trees are added in order."""
        n_classes = len(self.forest.classes)
        n_trees = len(self.forest.seeds)

        def count_outcomes(batch: pa.RecordBatch) -> np.ndarray:
            tree_votes = to_matrix(batch["ballots"])
            labels = batch["label"].to_numpy()
            max_votes = np.zeros(tree_votes.shape, np.int32)
            predicted = np.zeros_like(tree_votes)
            for label in range(n_classes):
                votes = np.cumsum(tree_votes == label, axis=1, dtype=np.int32)
                predicted[votes > max_votes], max_votes = label, np.maximum(
                    max_votes, votes
                )
            flags = np.stack(
                [
                    max_votes >= 0,
                    max_votes > 0,
                    (max_votes > 0) & (predicted != labels[:, None]),
                ],
                2,
            )
            return np.stack(
                [flags[labels == label].sum(axis=0) for label in range(n_classes)]
            )

        by_class = sum_over_batches(
            self._ballots, count_outcomes, (n_classes, n_trees, 3)
        ).astype(int)
        rows = [
            (
                scope,
                forest_size,
                n_samples,
                n_scored,
                n_errors / n_scored if n_scored else None,
            )
            for scope, curve in zip(self._scopes, [by_class.sum(axis=0), *by_class])
            for forest_size, (n_samples, n_scored, n_errors) in enumerate(
                curve.tolist(), start=1
            )
        ]
        schema = "scope string, n_trees int, n_samples bigint, n_judged bigint, oob_error double"
        return create_local_df(self.rows.sparkSession, rows, schema)

    def importance(self) -> DataFrame:
        """Return permutation importance as ``scope, feature_no, importance, importance_se``.

        Importance is the mean, over trees, of the drop in accuracy on the scope's OOB samples when
        the feature is permuted among all of the tree's OOB samples. Scopes without OOB samples are
        omitted.
        """
        tree_window = Window.partitionBy("scope", "tree")
        scopes = F.lit(self._scopes)
        scoped_df = self._marks().withColumn(
            "scope", F.explode(F.array(scopes[0], scopes[F.col("label") + 1]))
        )
        accuracy_df = scoped_df.groupBy("scope", "tree", "feature_no").agg(
            (F.sum("n_right") / F.sum("n_judged")).alias("accuracy")
        )
        accuracy_drop = F.min_by("accuracy", "feature_no").over(tree_window) - F.col(
            "accuracy"
        )
        loss_df = accuracy_df.withColumn("loss", accuracy_drop).where(
            F.col("feature_no") > 0
        )
        return loss_df.groupBy("scope", "feature_no").agg(
            F.avg("loss").alias("importance"),
            (F.stddev_samp("loss") / F.sqrt(F.count("*"))).alias("importance_se"),
        )

    def with_donors(self) -> DataFrame:
        """Pair each row with the donor samples that supply its permuted feature values.

        Returns one row per sample and donor, adding ``donor_id``, the donor's bins as ``donor``,
        and the ``trees`` that use the pair. For each tree, an OOB sample's donor is the next OOB
        sample in its block, wrapping around at the end. This permutes exactly the OOB samples, and
        the number of donors per sample grows only logarithmically with the number of trees.
        """
        seeds = self.forest.seeds

        def assign_donors(block: pa.Table) -> pa.Table:
            block = block.take(np.argsort(splitmix64(~block["sample_id"].to_numpy())))
            ids = block["sample_id"].to_numpy()
            block_size = len(block)
            tree_idx, row_idx = np.nonzero(draws(ids, seeds) == 0)
            donor_idx = np.roll(row_idx, -1)
            donor_idx[np.diff(tree_idx, append=-1) != 0] = row_idx[
                np.diff(tree_idx, prepend=-1) != 0
            ]
            order = np.argsort(
                pair_keys := row_idx * block_size + donor_idx, kind="stable"
            )
            starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
            row_idx, donor_idx = np.divmod(pair_keys[order[starts]], block_size)
            offsets, trees = (
                arr.astype(np.int32)
                for arr in (np.append(starts, len(tree_idx)), tree_idx)
            )
            pairs = (
                block.drop_columns("circle")
                .take(row_idx)
                .append_column("donor_id", [ids[donor_idx]])
            )
            pairs = pairs.append_column("donor", block["bins"].take(donor_idx))
            return pairs.append_column(
                "trees", pa.ListArray.from_arrays(offsets, trees[order])
            )

        n_blocks = max(math.ceil(self.n_rows / _PERMUTATION_BLOCK_ROWS), 1)
        bucketed_df = self.rows.withColumn(
            "circle", F.pmod(F.xxhash64("sample_id"), F.lit(n_blocks))
        )
        n_partitions = max(
            self.rows.rdd.getNumPartitions(), parallelism(self.rows.sparkSession)
        )
        donor_fields = StructType.fromDDL(
            "donor_id bigint, donor binary, trees array<int>"
        )
        schema = StructType([*self.rows.schema.toNullable(), *donor_fields])
        blocks = bucketed_df.repartition(n_partitions, "circle").groupBy("circle")
        return blocks.applyInArrow(assign_donors, schema)

    @property
    def _scopes(self) -> list[str]:
        return [ALL_SCOPE, *map(str, self.forest.classes)]

    @cached_property
    def _ballots(self) -> DataFrame:
        """``sample_id, label, ballots``: one vote per tree in order, ``_NO_VOTE`` if in-bag."""

        def predict_oob(plots: list[GrownPlot], rows: pa.Table) -> Iterator[pa.Table]:
            for plot in plots:
                if len(
                    plot_rows := rows.filter(plot.crown.labels(bin_matrix(rows)) >= 0)
                ):
                    tree_idx, row_idx = np.nonzero(
                        draws(plot_rows["sample_id"].to_numpy(), plot.seeds) == 0
                    )
                    tree_votes = np.full(
                        (len(plot_rows), len(plot.seeds)), _NO_VOTE, np.int16
                    )
                    tree_votes[row_idx, tree_idx] = plot.votes(
                        bin_matrix(plot_rows), row_idx, tree_idx
                    )
                    fields = pa.repeat(plot.first_tree, len(plot_rows)), as_vectors(
                        tree_votes
                    )
                    part = pa.StructArray.from_arrays(fields, ["first_tree", "ballots"])
                    parts = pa.ListArray.from_arrays(
                        np.arange(len(plot_rows) + 1, dtype=np.int32), part
                    )
                    yield plot_rows.select(["sample_id", "label"]).append_column(
                        "parts", parts
                    )

        schema = StructType.fromDDL(
            "sample_id bigint, label smallint, "
            "parts array<struct<first_tree: bigint, ballots: array<smallint>>>"
        )
        parts = F.flatten(F.collect_list("parts")).alias("parts")
        parts_df = self.forest.gather(self.rows, predict_oob, schema, parts)
        tree_votes = F.flatten(F.sort_array("parts")["ballots"])
        return parts_df.select("sample_id", "label", tree_votes.alias("ballots"))

    def _marks(self) -> DataFrame:
        """Count OOB votes (``n_judged``) and correct ones (``n_right``).

        Counts are per tree, class and permuted feature. Feature 0 is the unpermuted baseline.
        """

        def score_permutations(
            plots: list[GrownPlot], rows: pa.Table
        ) -> Iterator[pa.Table]:
            for plot in plots:
                counts = _count_oob_votes(plot, rows)
                feature_no, tree_idx, label = nonzero_idx = np.nonzero(
                    counts.any(axis=3)
                )
                totals = (
                    counts[nonzero_idx].sum(axis=1),
                    counts[nonzero_idx][:, 1].copy(),
                )
                yield pa.table(
                    [tree_idx + plot.first_tree, label, feature_no, *totals],
                    schema.names,
                )

        schema = StructType.fromDDL(
            "tree int, label int, feature_no int, n_judged bigint, n_right bigint"
        )
        sums = (F.sum(name).alias(name) for name in ("n_judged", "n_right"))
        paired_df = self.with_donors().drop("sample_id", "donor_id")
        return self.forest.gather(
            materialize(paired_df, drop_shuffle_files=True),
            score_permutations,
            schema,
            *sums,
        )


def _count_oob_votes(plot: GrownPlot, rows: pa.Table) -> np.ndarray:
    """Count the plot's incorrect and correct votes by permuted feature, tree and class."""
    oob_trees = rows["trees"].combine_chunks()
    tree_idx = oob_trees.flatten().to_numpy() - plot.first_tree
    row_idx = oob_trees.value_parent_indices()
    in_plot = (0 <= tree_idx) & (tree_idx < len(plot.seeds))
    samples = bin_matrix(rows), bin_matrix(rows, "donor"), rows["label"].to_numpy()
    return plot.variant_marks(*samples, row_idx.to_numpy()[in_plot], tree_idx[in_plot])
