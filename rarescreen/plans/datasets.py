"""Standalone preprocessing jobs that write datasets for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rarescreen.layout import SEED
from rarescreen.operators.imputation import ChainedImputer, ChainedImputerModel
from rarescreen.operators.ordering import ensure_id_column
from rarescreen.operators.rebalancing import sampler_named
from rarescreen.operators.reshape import filter_valid_vectors
from rarescreen.operators.roles import infer_type_roles
from rarescreen.operators.sampling import split_by_class
from rarescreen.operators.undersampling import drop_tomek_links, near_miss
from rarescreen.sources.model_store import load_model, save_model
from rarescreen.sources.tables import write_parquet


def write_imputed(
    applications: DataFrame, output_path: str, imputer_path: str, reuse: bool = False
) -> DataFrame:
    """Impute missing numeric values with chained regressions and write the result.

    The imputer is fitted on these rows and saved. With ``reuse``, the saved imputer is loaded
    instead, so new applications are imputed consistently with historical data.
    """
    if reuse:
        imputer = load_model(
            applications.sparkSession, imputer_path, ChainedImputerModel
        )
    else:
        imputer = ChainedImputer(infer_type_roles(applications).numbers).fit(
            applications
        )
        save_model(imputer, imputer_path)
    return write_parquet(imputer.transform(applications), output_path)


def write_split(
    applications: DataFrame,
    output_path: str,
    test_share: float = 0.25,
    seed: int = SEED,
) -> None:
    """Write the labelled rows as stratified ``split=train`` and ``split=test`` partitions."""
    split_df = split_by_class(applications, test_share, seed)
    split_df.write.partitionBy("split").parquet(output_path)


def write_rebalanced(
    vectors: DataFrame,
    output_path: str,
    sampler: str,
    ratio: float | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Resample and write the valid vectors; ``ratio`` overrides the named sampler's default."""
    options = {} if ratio is None else {"ratio": ratio}
    resample = sampler_named(sampler)
    return write_parquet(
        resample(_prepare_vectors(vectors), seed=seed, **options), output_path
    )


def write_thinned(
    vectors: DataFrame, output_path: str, ratio: float = 0.1, slack: float = 0.0
) -> DataFrame:
    """Write the valid vectors, undersampled with NearMiss to a fraud to non-fraud ``ratio``."""
    return write_parquet(
        near_miss(_prepare_vectors(vectors), ratio, slack=slack), output_path
    )


def write_without_links(
    vectors: DataFrame, output_path: str, slack: float = 0.0
) -> DataFrame:
    """Write the valid vectors without Tomek links (opposite-class mutual nearest neighbours)."""
    return write_parquet(
        drop_tomek_links(_prepare_vectors(vectors), slack=slack), output_path
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    return ensure_id_column(filter_valid_vectors(vectors))
