import numpy as np
import pandas as pd
import pytest
from rarescreen.queries import preparation
from rarescreen.queries.tables_sql import NUMERIC_COLUMNS
from rarescreen.runtime import create_small_table
from tests.support import read, to_pandas


def impute_row_by_row(training, incoming, max_rounds=10):
    """Reference chained-equations imputer: fit one row-level regression per column per round."""
    missing_masks = [~np.isfinite(table) for table in (training, incoming)]
    observed = np.where(missing_masks[0], np.nan, training)
    tables = [
        np.where(m, np.nanmean(observed, axis=0), t)
        for m, t in zip(missing_masks, (training, incoming))
    ]
    non_constant = np.flatnonzero(
        np.nanmax(observed, axis=0) > np.nanmin(observed, axis=0)
    )
    for rounds in range(1, max_rounds + 1):
        previous = tables[0].copy()
        for column in missing_masks[0].sum(axis=0).argsort(kind="stable"):
            predictors = non_constant[non_constant != column]
            observed_rows = tables[0][~missing_masks[0][:, column]]
            mean = observed_rows[:, predictors].mean(axis=0)
            std = tables[0][:, predictors].std(axis=0)
            x = (observed_rows[:, predictors] - mean) / std
            y = observed_rows[:, column]
            weights = np.linalg.lstsq(x, y - y.mean(), rcond=1e-9)[0] / std
            for table, mask in zip(tables, missing_masks):
                is_missing = mask[:, column]
                table[is_missing, column] = (
                    table[is_missing][:, predictors] - mean
                ) @ weights + y.mean()
        if np.abs(tables[0] - previous).sum(axis=1).max() < 0.001 * np.nanmax(
            np.abs(observed)
        ):
            break
    return tables, missing_masks, rounds


def make_numeric_df(spark, values):
    names = [f"c{i}" for i in range(values.shape[1])]
    return create_small_table(
        spark, values.tolist(), ", ".join(f"{name} double" for name in names)
    )


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_iterative_impute_matches_reference_on_both_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    table_names = ["applications", "incoming_applications"]
    sources = [
        read(data_dir, name).drop_duplicates("transaction_id") for name in table_names
    ]
    columns = [name for name in NUMERIC_COLUMNS if np.isfinite(sources[0][name]).any()]
    imputed_tables, missing_masks, rounds = impute_row_by_row(
        *(s[columns].to_numpy(float) for s in sources)
    )
    expected = {
        (name, source.transaction_id.iloc[row], columns[column]): table[row, column]
        for name, source, table, mask in zip(
            table_names, sources, imputed_tables, missing_masks
        )
        for row, column in np.argwhere(mask)
    }

    imputed_cells = to_pandas(preparation.iterative_impute(spark, data_dir))
    assert set(imputed_cells.rounds) == {rounds} and len(imputed_cells) == len(expected)
    actual = imputed_cells.set_index(
        ["source_table", "transaction_id", "feature"]
    ).imputed.to_dict()
    assert actual == pytest.approx(expected, rel=1e-6, abs=1e-7)
