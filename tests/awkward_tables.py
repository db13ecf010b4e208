"""Inject edge cases into the smallest test tables. All injected values and lines are synthetic."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq


def write_edge_case_tables(source_dir, target_dir):
    corruptors = {
        "applications": _corrupt_applications,
        "incoming_applications": _corrupt_feed,
        "application_csv": _corrupt_lines,
        "feature_vectors": _corrupt_vectors,
        "model_scores": _corrupt_scores,
        "fold_predictions": _corrupt_predictions,
        "trials": lambda rows: rows[0].update(params=None),
    }
    for name, corrupt in corruptors.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        corrupt(rows)
        random.Random(1).shuffle(rows)
        corrupted_table = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            corrupted_table, f"{target_dir}/{name}.parquet", row_group_size=128
        )


def _corrupt_applications(rows):
    for i, row in enumerate(rows):
        if i % 3 == 0:
            row.update(
                rows[0],
                transaction_id=row["transaction_id"],
                fraud_bool=row["fraud_bool"],
            )
        row["velocity_4w"] = None
        row["velocity_24h"] = 0.1
        row["channel"] = "web"
        row["housing_status"] = None
        # Constant where yearly_income is non-null; varies otherwise.
        row["branch_count_8w"] = i if row["yearly_income"] is None else 7
    edge_case_values = [math.inf, -math.inf, math.nan, -0.0, 0.0, 1e-300, 1e12]
    for row, value in zip(rows[1::31], edge_case_values * 3):
        row["opening_balance"] = value
    for row, text in zip(
        rows[2::29], ["", " ", "a.b", "`", "it's", "～", "\U0001f600", "null"]
    ):
        row["payment_type"] = text
    for row, label in zip(rows[5::97], [None, 2, -1, None]):
        row["fraud_bool"] = label
    for row, documents in zip(
        rows[7::53], [[], [None], [None, "a"], ["a", None], ["null"]]
    ):
        row["id_documents"] = documents
    rows[10]["phone_home_valid"] = -1
    preserved_cols = ("transaction_id", "submitted_at", "fraud_bool")
    rows[11].update(
        {name: None for name in rows[11] if name not in (*preserved_cols, "channel")}
    )


def _corrupt_feed(rows):
    for row in rows:
        if row["transaction_id"] % 7 == 0:
            row.update(opening_balance=math.inf, payment_type="", device_os=None)
    rows.extend([rows[0]] * 70)


def _corrupt_lines(rows):
    header = next(row for row in rows if row["line_no"] == 1)
    fields = next(row for row in rows if row["line_no"] == 2)["line_text"].split(",")

    def replace_field(index, text):
        return ",".join([*fields[:index], text, *fields[index + 1 :]])

    lines = [
        header["line_text"],
        replace_field(4, '"say ""hi"", twice"'),
        replace_field(4, '""'),
        replace_field(4, " padded "),
        replace_field(4, 'five" nail'),
        replace_field(4, "back\\slash"),
        replace_field(0, "#1"),
        replace_field(2, "yesterday"),
        replace_field(9, "2147483648"),
        replace_field(10, '"3"'),
        replace_field(1, "99999999999999999999"),
        replace_field(25, "1e3"),
        "",
        "   ",
        ",",
        ",".join(fields) + ",",
        "," * 32,
    ]
    for name in ("a b+c%20.csv", "_été=1:2.csv"):
        rows += [
            dict(file_name=name, line_no=i, line_text=line)
            for i, line in enumerate(lines, 1)
        ]
    rows.append(header | {"file_name": "only_header.csv"})


def _corrupt_vectors(rows):
    common_vector = next(row["features"] for row in rows if row["features"])
    for row in rows[::3]:
        row["features"] = common_vector
    for row, value in zip(rows[1::17], [None, math.inf, -math.inf, math.nan]):
        row["features"] = [value, *common_vector[1:]]
    rows[2]["features"], rows[5]["features"], rows[8]["fraud_bool"] = (
        [],
        common_vector + [0.0],
        3,
    )


def _corrupt_scores(rows):
    def make_score_rows(name, pairs):
        return [
            rows[0] | dict(model_name=name, fraud_bool=y, score=score)
            for y, score in pairs
        ]

    rows += make_score_rows("only_fraud", [(1, 0.9), (1, 0.2)])
    rows += make_score_rows("only_honest", [(0, 0.9), (0, 0.5)])
    rows += make_score_rows(
        "unusable", [(None, 0.3), (1, math.inf), (0, -math.inf), (2, 0.1), (0, None)]
    )
    rows += make_score_rows("", [(1, 0.5), (0, 0.5)] * 150)
    rows += make_score_rows("Decision_Tree", [(1, -0.0), (0, 0.0), (0, -3.0), (1, 7.0)])
    rows += make_score_rows(
        "even_steps", [(1, 2.0)] + [(0, step / 100) for step in range(100)]
    )
    rows += make_score_rows(
        "tied_misses", [(1, 0.9), (0, 0.8), (1, 0.7), (0, 0.6), (0, 0.6)]
    )
    rows += make_score_rows("tied_misses", [(0, 0.1)] * 37)


def _corrupt_predictions(rows):
    rows += [
        rows[0] | {"trial_id": -1},
        rows[1] | {"score": math.inf},
        rows[2] | {"fold_no": 9},
    ]
    rows += [rows[3]] * 400
