"""The price model: one ensemble of extremely randomised trees per zone.

Zones differ in size and price level, so each gets its own model. Models are DataFrame rows, so they
are trained, stored and joined with their zone's rows like any other data.

Every tree is fitted on all of its zone's training rows. Training is tree-parallel if those rows fit
in one task; otherwise it is data-parallel, with the rows partitioned across tasks and their split
statistics summed. Both strategies produce the same trees.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattcurve.models import blocks, random_trees
from wattcurve.models.matrices import as_matrix, as_vector, pack_counts_and_weights
from wattcurve.models.random_trees import TreeGrower, DataProfile, Trees, TreeTraversal
from wattcurve.names import PREDICTION, TIMESTAMP, TARGET, ZONE
from wattcurve.operators.features import MODEL_INPUTS
from wattcurve.operators.folds import FOLD_KEY, FOLD_START, FOLD_STARTS
from wattcurve.operators.lookup import lookup_join
from wattcurve.session import (
    new_shared_path,
    run_concurrently,
    materialize,
    get_parallelism,
)
from wattcurve.settings import ForestSettings
from wattcurve.sources.tables import require_columns

# A part is the subset of an ensemble's trees trained by one task. Each needs its own copy of the
# rows, so use only one per this many rows, and only split ensembles that would become stragglers.
ROWS_PER_PART = 2_048
MAX_PARTS = 8
_PARTS_PER_TASK = 4
# Maximum number of data-parallel ensembles trained concurrently.
_MAX_CONCURRENT_LARGE_FITS = 4

PARTS_SCHEMA = """
    part int, train_rows bigint, lowest_target double, highest_target double, gains array<double>,
    roots array<int>, split_input array<int>, threshold array<double>, left array<int>,
    value array<double>"""
_TRAIN_COLUMNS = [TIMESTAMP, *MODEL_INPUTS, TARGET]


@dataclass(frozen=True)
class ZoneSizes:
    """Row counts per zone, computed once per job and reused for fitting and scoring.

    They only affect how the work is partitioned, never its result.
    """

    table: DataFrame
    train_rows: int
    most_train_rows: int
    most_rows: int

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        is_train: Column | bool = True,
        folds: DataFrame | None = None,
    ) -> ZoneSizes:
        """Count total and training rows per zone, joining the fold starts if ``folds`` is given."""
        counts_df = rows.groupBy(ZONE).agg(
            F.count("*").alias("rows"), F.count_if(F.lit(is_train)).alias("train_rows")
        )
        if folds is not None:
            counts_df = counts_df.join(folds, ZONE)
        agg_exprs = [F.sum("train_rows"), F.max("train_rows"), F.max("rows")]
        observation = Observation()
        counts_df = materialize(
            counts_df.observe(observation, *map(F.zeroifnull, agg_exprs)), "zone-sizes"
        )
        return cls(counts_df, *observation.get.values())


@dataclass(frozen=True)
class Forest:
    """Trained ensembles: ``parts`` has one or more rows for each value of ``key``."""

    parts: DataFrame
    key: Sequence[str] = (ZONE,)

    def predict(
        self, rows: DataFrame, keep_cols: Sequence[str], sizes: ZoneSizes | None = None
    ) -> DataFrame:
        """Return ``keep_cols``, ``y_pred`` and ``train_rows`` for the rows that have a model.

        Each zone's rows are cogrouped with its model. Zones too large for one task are salted, and
        their model is replicated per salt value. Rows are counted to find those zones, unless the
        ``sizes`` of their source table are given.
        """
        sizes = sizes or ZoneSizes.of(rows)
        large_zones = sizes.table.where(F.col("rows") > blocks.MAX_TASK_ROWS).select(
            ZONE, "rows"
        )
        return self._scored(
            rows,
            keep_cols,
            large_zones if sizes.most_rows > blocks.MAX_TASK_ROWS else None,
        )

    def predict_few(self, rows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Like :meth:`predict`, but skip counting. Use for a small, fixed row count per zone."""
        return self._scored(rows, keep_cols, None)

    def _scored(
        self, rows: DataFrame, keep_cols: Sequence[str], large: DataFrame | None
    ) -> DataFrame:
        require_columns(rows, MODEL_INPUTS, "The table to score")
        key = list(self.key)
        salted_key = [*self.key, "share"]
        rows = rows.select(*dict.fromkeys([*key, TIMESTAMP, *keep_cols, *MODEL_INPUTS]))
        if large is None:
            rows, models_df = (
                df.withColumn("share", F.lit(0)) for df in (rows, self.parts)
            )
        else:
            num_salts = F.coalesce(F.ceil(F.col("rows") / blocks.BLOCK_ROWS), F.lit(1))
            row_salt = F.pmod(F.hash(TIMESTAMP), num_salts)
            all_salts = F.sequence(F.lit(0), num_salts - 1)
            rows = lookup_join(rows, large, [ZONE], "left").withColumn(
                "share", row_salt
            )
            # Re-alias the columns so the two sides of the cogroup do not share column references.
            models_df = self.parts.join(large.toDF(*large.columns), ZONE, "left")
            models_df = models_df.withColumn("share", F.explode(all_salts))
        prediction_fields = StructType.fromDDL(
            f"{PREDICTION} double, train_rows bigint"
        )
        schema = StructType(
            [*rows.select(*keep_cols).schema, *prediction_fields]
        ).toNullable()
        arrow_schema = to_arrow_schema(schema)
        keep_cols = list(keep_cols)

        def score_group(rows: pa.Table, parts: pa.Table) -> pa.Table:
            if not parts.num_rows:
                return arrow_schema.empty_table()
            train_rows = pa.repeat(parts["train_rows"][0], rows.num_rows)
            columns = [
                *rows.select(keep_cols).columns,
                _predict(parts, as_matrix(rows)),
                train_rows,
            ]
            return pa.table(columns, schema=arrow_schema)

        num_tasks = get_parallelism(rows.sparkSession)
        grouped = [
            df.repartition(num_tasks, *salted_key).groupBy(salted_key)
            for df in (rows, models_df)
        ]
        return grouped[0].cogroup(grouped[1]).applyInArrow(score_group, schema)

    def importances(self) -> DataFrame:
        """Return each feature's fraction of the squared error reduction, averaged over models."""
        feature_indices = range(len(MODEL_INPUTS))
        models_df = self.parts.groupBy(*self.key).agg(
            F.array(*(F.sum(F.col("gains")[i]) for i in feature_indices)).alias(
                "gains"
            ),
            F.max("train_rows").alias("train_rows"),
        )
        total_gain = F.aggregate("gains", F.lit(0.0), lambda acc, gain: acc + gain)
        # A model with no splits has null importances and is excluded from the average.
        model_importances = [
            F.try_divide(F.col("gains")[i], "total") for i in feature_indices
        ]
        mean_importances = [
            F.zeroifnull(F.avg(importance)) for importance in model_importances
        ]
        entries = [
            F.struct(
                -importance,
                F.lit(name).alias("feature"),
                importance.alias("importance"),
            )
            for name, importance in zip(MODEL_INPUTS, mean_importances)
        ]
        return (
            models_df.withColumn("total", total_gain)
            .agg(
                F.sort_array(F.array(*entries)).alias("ranked"),
                F.sum("train_rows").alias("rows"),
            )
            .where(F.col("rows").isNotNull())
            .select(F.posexplode("ranked").alias("index", "entry"), "rows")
            .select(
                "entry.feature",
                "entry.importance",
                (F.col("index") + 1).alias("importance_rank"),
                F.col("rows").alias("train_rows"),
            )
        )


def _predict(parts: pa.Table, features: np.ndarray) -> np.ndarray:
    prediction_sum = np.zeros(len(features))
    num_trees = 0
    for index in np.argsort(as_vector(parts, "part")):
        part = Trees(*(parts[name][index].values.to_numpy() for name in Trees._fields))
        prediction_sum += part.total(features)
        num_trees += len(part.roots)
    min_targets = as_vector(parts, "lowest_target")
    max_targets = as_vector(parts, "highest_target")
    return np.clip(prediction_sum / num_trees, min_targets.min(), max_targets.max())


def _ensemble_keys(zone: dict) -> list[dict]:
    """Return the keys of a zone's ensembles: one per fold, or a single key without folds."""
    if FOLD_STARTS not in zone:
        return [zone]
    return [{**zone, FOLD_START: fold_start} for fold_start in zone[FOLD_STARTS]]


def _training_examples(
    ensemble: dict, columns: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Extract features and targets from ``_TRAIN_COLUMNS``, keeping rows before any fold start."""
    timestamps, *features, target = columns
    row_filter = (
        timestamps < np.datetime64(ensemble[FOLD_START])
        if FOLD_START in ensemble
        else slice(None)
    )
    return np.column_stack(features)[row_filter], target[row_filter]


def _build_part_table(
    metadata: dict, train: tuple, trees: Trees, gains: np.ndarray, schema: pa.Schema
) -> pa.Table:
    train_stats = dict(zip(("train_rows", "lowest_target", "highest_target"), train))
    return pa.Table.from_pylist(
        [{**metadata, **train_stats, "gains": gains, **trees._asdict()}], schema
    )


def _fit_tree_parallel(
    train: DataFrame, sizes: ZoneSizes, settings: ForestSettings, schema: StructType
) -> DataFrame:
    """Train the ensembles whose rows fit in a single task.

    Each part receives one copy of its zone's rows and trains a subset of the trees in each of the
    zone's ensembles.
    """
    arrow_schema = to_arrow_schema(schema)

    def fit_part(rows: pa.Table) -> pa.Table:
        [metadata] = rows.drop_columns(_TRAIN_COLUMNS).slice(0, 1).to_pylist()
        tree_ids = range(metadata["part"], settings.trees, metadata["parts"])
        columns = [as_vector(rows, name) for name in _TRAIN_COLUMNS]
        part_tables = [arrow_schema.empty_table()]
        for ensemble in _ensemble_keys(metadata):
            features, target = _training_examples(ensemble, columns)
            if len(target):
                train_stats = len(target), target.min(), target.max()
                trees, gains = random_trees.grow(features, target, tree_ids, settings)
                part_tables.append(
                    _build_part_table(ensemble, train_stats, trees, gains, arrow_schema)
                )
        return pa.concat_tables(part_tables)

    num_tasks = get_parallelism(train.sparkSession)
    rows_per_part = max(ROWS_PER_PART, sizes.train_rows / (_PARTS_PER_TASK * num_tasks))
    workload = F.col("train_rows")
    if FOLD_STARTS in sizes.table.columns:
        workload *= F.greatest(F.array_size(FOLD_STARTS), F.lit(1))
    num_parts = F.least(
        F.ceil(workload / rows_per_part), F.lit(min(MAX_PARTS, settings.trees))
    )
    small_zones = sizes.table.where(F.col("train_rows") <= blocks.MAX_TASK_ROWS)
    # Assign a zone's parts to consecutive partitions. Hashing each part would cause collisions.
    partition_id = F.pmod(
        F.hash(ZONE).cast("long") + F.col("part"), F.lit(num_tasks)
    ).cast("int")
    return (
        lookup_join(
            train,
            small_zones.withColumn("parts", num_parts).drop("rows", "train_rows"),
            [ZONE],
        )
        .withColumn(
            "part", F.explode(F.sequence(F.lit(0), (F.col("parts") - 1).cast("int")))
        )
        .withColumn("task", partition_id)
        .repartitionById(num_tasks, "task")
        .groupBy("task", ZONE, "part")
        .applyInArrow(fit_part, schema)
    )


def _fit_data_parallel(
    columns: RDD, ensemble: dict, settings: ForestSettings, schema: pa.Schema
) -> pa.Table:
    """Train one ensemble on distributed blocks. Each pass aggregates one level of all its trees."""
    train_rdd = columns.map(partial(_training_examples, ensemble)).filter(
        lambda block: len(block[1])
    )
    if train_rdd.isEmpty():
        return schema.empty_table()
    profile = blocks.tree_reduce(
        train_rdd.map(lambda block: DataProfile.of(*block)), DataProfile.merged
    )
    scales = profile.scales(settings.trees)
    block_rows = min(
        profile.rows // train_rdd.getNumPartitions() + 1, blocks.BLOCK_ROWS
    )
    tree_groups = random_trees.group_trees(range(settings.trees), block_rows)
    growers = [TreeGrower(tree_ids, scales, settings) for tree_ids in tree_groups]

    def compute_split_stats(requests: list[tuple], block: tuple) -> blocks.Sums:
        packed_block = block[0], pack_counts_and_weights(block[1])
        return [
            TreeTraversal(*packed_block, trees).tallies(routes, points)
            for trees, routes, points in requests
        ]

    binned_rdd = train_rdd.map(
        lambda block: (scales.bins(block[0]), scales.in_steps(block[1]))
    )
    with blocks.CachedBlocks(binned_rdd) as cached_blocks:
        while active_growers := [grower for grower in growers if len(grower.points)]:
            requests = [
                (grower.trees, grower.routes, grower.points)
                for grower in active_growers
            ]
            for grower, stats in zip(
                active_growers,
                cached_blocks.summed(partial(compute_split_stats, requests)),
            ):
                grower.advance(stats)
    return _build_part_table(
        ensemble, profile[1:], *random_trees.merge_tree_groups(growers), schema
    )


def _fit_large_ensembles(
    train: DataFrame, sizes: ZoneSizes, settings: ForestSettings, schema: StructType
) -> DataFrame:
    """Train and write the ensembles of zones too large for one task, a few zones at a time.

    The rows are first range-partitioned and materialised, so each zone reads only its own files.
    """
    spark = train.sparkSession
    arrow_schema = to_arrow_schema(schema)
    large_zones = sizes.table.where(F.col("train_rows") > blocks.MAX_TASK_ROWS)
    rows = lookup_join(train, large_zones, [ZONE], "left_semi").repartitionByRange(
        ZONE, TIMESTAMP
    )
    rows = materialize(rows, "large-zones")

    def fit_zone(zone: dict) -> pa.Table:
        zone_df = rows.where(F.col(ZONE) == zone[ZONE]).select(_TRAIN_COLUMNS)
        fit_ensemble = partial(
            _fit_data_parallel, blocks.of(zone_df, zone["train_rows"])
        )
        return pa.concat_tables(
            fit_ensemble(key, settings, arrow_schema) for key in _ensemble_keys(zone)
        )

    path = new_shared_path(spark, "large-ensembles")
    pending_zones = large_zones.toLocalIterator()
    while zone_batch := list(islice(pending_zones, _MAX_CONCURRENT_LARGE_FITS)):
        parts = run_concurrently(
            spark, *(partial(fit_zone, zone.asDict()) for zone in zone_batch)
        )
        spark.createDataFrame(pa.concat_tables(parts), schema).write.parquet(
            path, "append"
        )
    return spark.read.schema(schema).parquet(path)


def _fit(
    train: DataFrame, sizes: ZoneSizes, settings: ForestSettings, key: str
) -> DataFrame:
    train = train.select(ZONE, *_TRAIN_COLUMNS)
    schema = StructType.fromDDL(f"{key}, {PARTS_SCHEMA}")
    parts = _fit_tree_parallel(train, sizes, settings, schema)
    if sizes.most_train_rows > blocks.MAX_TASK_ROWS:
        parts = parts.union(_fit_large_ensembles(train, sizes, settings, schema))
    return parts


def fit_forest(
    train: DataFrame, settings: ForestSettings, sizes: ZoneSizes | None = None
) -> Forest:
    """Train one ensemble per zone. Each depends only on its zone's rows and the seed."""
    return Forest(_fit(train, sizes or ZoneSizes.of(train), settings, f"{ZONE} bigint"))


def fit_per_fold(
    history: DataFrame, settings: ForestSettings, sizes: ZoneSizes
) -> Forest:
    """Train an ensemble for each fold start in ``sizes``, on its zone's rows before that day."""
    return Forest(
        _fit(history, sizes, settings, f"{ZONE} bigint, {FOLD_START} date"), FOLD_KEY
    )


def fit_pooled(train: DataFrame, settings: ForestSettings) -> Column:
    """Train one ensemble on the rows of all zones, and return its prediction as a column.

    Training is always data-parallel. The settings bound the ensemble's size, so it is shipped to
    the executors with the UDF and scoring needs no shuffle.
    """
    columns = blocks.of(train.select(_TRAIN_COLUMNS), train.count())
    schema = to_arrow_schema(StructType.fromDDL(PARTS_SCHEMA))
    ensemble = _fit_data_parallel(columns, {}, settings, schema)

    @F.arrow_udf("double")
    def forecast(features: pa.Array) -> pa.Array:
        return pa.array(
            _predict(ensemble, as_matrix(pa.RecordBatch.from_struct_array(features)))
        )

    return forecast(F.struct(*MODEL_INPUTS))
