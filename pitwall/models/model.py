"""Models that bundle a predictor with its fitted feature preprocessing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.numeric import finite_or_null
from pitwall.models.examples import FEATURES_COL, Examples
from pitwall.models.learners import Learner
from pitwall.models.predictor import Predictor
from pitwall.operators import encoding
from pitwall.operators.profiling import columns_of_type
from pitwall.operators.quantiles import compute_medians
from pitwall.session import in_pool, run_concurrently
from pitwall.sources.csv_files import require_columns
from pitwall.sources.reports import create_small_dataframe
from pitwall.sources.storage import (
    load_json,
    save_json,
    save_table,
    new_scratch_path,
    repartition_small_input,
    stage,
)


class LeakageError(ValueError):
    """Raised when a feature would leak the label."""


def check_no_leakage(
    feature_cols: Iterable[str], forbidden_cols: Iterable[str], reason: str
) -> None:
    """Raise :class:`LeakageError` if any feature column is forbidden."""
    leaking_cols = sorted(set(feature_cols) & set(forbidden_cols))
    if leaking_cols:
        raise LeakageError(f"Refusing to train on {', '.join(leaking_cols)}: {reason}")


@dataclass(frozen=True)
class FeatureSpec:
    """Defines the feature vector: imputed numeric features, followed by one-hot encoded categories.

    The same rules apply to training and scoring. Null or non-finite numbers are imputed from
    ``fills``, a missing column becomes 0, and extra columns are ignored. Each of the ``levels``
    is a 0/1 indicator in a sparse vector, and any other level is encoded as all zeros.

    A categorical column with a lookup table in ``rates`` is target-encoded as its level's label rate.
    It must be present, and unseen levels fall back to the fill value, which is the global label mean.
    """

    fills: Mapping[str, float | None]
    levels: Mapping[str, Sequence[encoding.Level]] = field(default_factory=dict)
    rates: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def learn(cls, train_df: DataFrame, columns: Sequence[str]) -> FeatureSpec:
        """Fit a spec on training data, using distinct levels for string columns and median imputation for the rest."""
        categorical_cols = columns_of_type(train_df.select(*columns), "string")
        numeric_cols = [name for name in columns if name not in categorical_cols]
        return cls(
            compute_medians(train_df, numeric_cols),
            {
                name: encoding.get_distinct_levels(train_df, name)
                for name in categorical_cols
            },
        )

    def and_indicators_of(
        self,
        df: DataFrame,
        columns: Sequence[str],
        allow_high_cardinality: bool = False,
    ) -> FeatureSpec:
        """Return a spec that also one-hot encodes ``columns``, dropping the redundant first level of each."""
        levels = {
            name: encoding.get_distinct_levels(df, name, allow_high_cardinality)[1:]
            for name in columns
        }
        return FeatureSpec(self.fills, {**self.levels, **levels}, self.rates)

    def and_telling_indicators_of(
        self, train_df: DataFrame, column: str, label: str, most: int
    ) -> FeatureSpec:
        """Return a spec that also one-hot encodes the top ``most`` informative levels of a column of any cardinality."""
        selected_levels = (
            encoding.select_informative_levels(train_df, column, label, most)
            .select("level")
            .collect()
        )
        return FeatureSpec(
            self.fills,
            {**self.levels, column: sorted(level for (level,) in selected_levels)},
            self.rates,
        )

    def and_rate_of(self, train_df: DataFrame, column: str, label: str) -> FeatureSpec:
        """Return a spec that also target-encodes a categorical column of any cardinality."""
        global_mean = train_df.agg(F.avg(label)).first()[0] or 0.0
        rates_df = stage(
            encoding.label_rates(train_df, column, label, global_mean), "label-rates"
        )
        return FeatureSpec(
            {**self.fills, column: global_mean},
            self.levels,
            {**self.rates, column: rates_df},
        )

    def features(self) -> list[tuple[str, str]]:
        """Return (feature name, source column) pairs in vector order."""
        indicators = (
            (f"{name}_{level}", name)
            for name, levels in self.levels.items()
            for level in levels
        )
        return [*zip(self.fills, self.fills), *indicators]

    def indicator_count(self) -> int:
        """Return the number of indicator features at the end of the vector."""
        return sum(map(len, self.levels.values()))

    def values(self, df: DataFrame) -> list[Column]:
        """Return the numeric feature expressions for a DataFrame from :meth:`for_scoring` or :meth:`for_training`."""
        available_cols, expressions = set(df.columns), []
        for name, fill_value in self.fills.items():
            raw_value = (
                F.col(name).try_cast("double") if name in available_cols else F.lit(0.0)
            )
            value = (
                F.col(encoding.rate_name(name))
                if name in self.rates
                else finite_or_null(raw_value)
            )
            expressions.append(F.coalesce(value, F.lit(float(fill_value or 0))))
        return expressions

    def for_scoring(self, df: DataFrame) -> DataFrame:
        """Add the fitted target encodings to ``df``."""
        require_columns(df.columns, self.rates, "The table to score")
        for column, rates_df in self.rates.items():
            df = encoding.with_target_encoding(df, rates_df, [column])
        return df

    def for_training(
        self, train_df: DataFrame, key_cols: Sequence[str], label: str
    ) -> DataFrame:
        """Add out-of-fold target encodings to ``train_df``, so that no row's encoding uses its own label."""
        check_no_leakage([*self.fills, *self.levels], [label], "it is the label")
        require_columns(train_df.columns, [label], "The training table")
        for column in self.rates:
            train_df = encoding.with_out_of_fold_target_encoding(
                train_df, key_cols, column, label
            )
        return train_df

    def assemble(
        self,
        df: DataFrame,
        numeric_exprs: Sequence[Column],
        level_exprs: Sequence[Column],
    ) -> DataFrame:
        """Add a feature vector assembled from the given numeric and level-name expressions."""
        indicator_names = [name for name, _ in self.features()[len(self.fills) :]]
        return encoding.with_feature_vector(
            df, FEATURES_COL, numeric_exprs, level_exprs, indicator_names
        )

    def with_features(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` for scoring and add the feature vector column."""
        return self._encoded(repartition_small_input(self.for_scoring(df)))

    def examples(
        self, train_df: DataFrame, key_cols: Sequence[str], label: str
    ) -> Examples:
        """Encode ``train_df`` as a :class:`Examples`."""
        return Examples(
            self._encoded(self.for_training(train_df, key_cols, label)),
            key_cols,
            label,
            self.indicator_count(),
        )

    def _encoded(self, df: DataFrame) -> DataFrame:
        level_exprs = [
            encoding.level_name(name) for name in self.levels if name in df.columns
        ]
        return self.assemble(df, self.values(df), level_exprs).drop(
            *map(encoding.rate_name, self.rates)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_json(
            spark,
            {"fills": self.fills, "levels": self.levels, "rates": list(self.rates)},
            f"{path}/inputs",
        )
        for column, rates_df in self.rates.items():
            save_table(rates_df, f"{path}/rates/{column}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureSpec:
        metadata = load_json(spark, f"{path}/inputs")
        rates = {
            column: spark.read.parquet(f"{path}/rates/{column}")
            for column in metadata["rates"]
        }
        return cls(metadata["fills"], metadata["levels"], rates)


@dataclass(frozen=True)
class Model:
    """A persistable model that scores raw rows. Tree models also provide feature importances."""

    inputs: FeatureSpec
    predictor: Predictor

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Append a prediction column to a batch or streaming DataFrame, leaving its other columns unchanged."""
        return self.predictor.predict(self.inputs.with_features(df), output_col).drop(
            FEATURES_COL
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.inputs.save(spark, path)
        self.predictor.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Model:
        predictor = Predictor.load(spark, path)
        return cls(FeatureSpec.load(spark, path), predictor)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank all features by their share of the total error reduction."""
        splits_df = self.predictor.nodes(spark).filter(F.col("left") >= 0)
        reductions = dict(
            splits_df.groupBy("input").agg(F.sum("error_reduction")).collect()
        )
        total = sum(reductions.values()) or 1.0
        importance_rows = [
            (*names, reductions.get(index, 0.0) / total)
            for index, names in enumerate(self.inputs.features())
        ]
        importance_rows.sort(key=lambda row: (-row[2], row[0]))
        return create_small_dataframe(
            spark,
            ((rank, *row) for rank, row in enumerate(importance_rows, start=1)),
            "importance_rank int, feature string, source_column string, importance double",
        )


def score_with_models(models: Mapping[str, Model], df: DataFrame) -> DataFrame:
    """Append one prediction column per model, named after its key in ``models``."""
    for output_col, model in models.items():
        df = model.score(df, output_col)
    return df


def fit_or_load_model(
    learner: Learner, feature_spec: FeatureSpec, training_set: Examples, path: str
) -> Model:
    """Fit a model and save it at ``path``, reusing any parts that an earlier run completed there.

    A part is reused only if the settings and training data match. Each model gets its own scheduler pool,
    so that the many short jobs of boosting don't queue behind a forest's long ones.
    """
    with in_pool(training_set.spark, f"fit-{path.rpartition('/')[2]}"):
        model = Model(
            feature_spec, Predictor(path, tuple(learner.fit(training_set, path)))
        )
        model.save(training_set.spark, path)
    return model


def fit_model(
    learner: Learner,
    feature_spec: FeatureSpec,
    train_df: DataFrame,
    key_cols: Sequence[str],
    label: str,
    path: str | None = None,
) -> Model:
    """Encode ``train_df`` and call :func:`fit_or_load_model`. ``path`` defaults to a new scratch directory."""
    path = path or f"{new_scratch_path(train_df.sparkSession, 'fit')}/model"
    return fit_or_load_model(
        learner, feature_spec, feature_spec.examples(train_df, key_cols, label), path
    )


def fit_models(
    learners: Mapping[str, Learner],
    feature_spec: FeatureSpec,
    training_set: Examples,
    base_path: str,
) -> dict[str, Model]:
    """Fit the learners concurrently, saving each to ``base_path/<name>``. If one fails, the others are still saved."""

    def fit_learner(name: str) -> Model:
        return fit_or_load_model(
            learners[name], feature_spec, training_set, f"{base_path}/{name}"
        )

    return dict(
        zip(learners, run_concurrently(training_set.spark, fit_learner, learners))
    )
