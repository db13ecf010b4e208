"""DuckDB reference SQL for the exact neighbour queries, using brute-force pairwise distances."""

_DISTANCE_CTES = """
usable AS (
    SELECT transaction_id AS id, fraud_bool, features FROM feature_vectors
    WHERE fraud_bool IN (0, 1) AND len(features) = 20
      AND len([x FOR x IN features IF isfinite(x)]) = 20
),
from_fraud AS (
    SELECT a.id, b.id AS other_id, b.fraud_bool AS other_label,
           list_distance(a.features, b.features) AS distance
    FROM usable a JOIN usable b ON a.id <> b.id WHERE a.fraud_bool = 1
)"""

NEAREST_TO_FRAUD = f"""
WITH {_DISTANCE_CTES}
SELECT id AS transaction_id,
       row_number() OVER (PARTITION BY id ORDER BY distance, other_id)::INT AS rank_no,
       other_id AS neighbour_id, other_label AS neighbour_label, distance
FROM from_fraud QUALIFY rank_no <= 5"""

NEAR_MISS_ROWS = f"""
WITH {_DISTANCE_CTES},
closeness AS (
    SELECT other_id, list_sum(min(distance, 3)) / 3 AS mean_distance
    FROM from_fraud WHERE other_label = 0 GROUP BY other_id
)
SELECT other_id AS transaction_id, 0 AS fraud_bool, mean_distance FROM closeness
QUALIFY row_number() OVER (ORDER BY mean_distance, other_id)
        <= 10 * (SELECT sum(fraud_bool) FROM usable)
UNION ALL
SELECT id, 1, NULL FROM usable WHERE fraud_bool = 1"""

TOMEK_LINKS = f"""
WITH {_DISTANCE_CTES},
offers AS (
    SELECT * FROM from_fraud
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, other_id) = 1 AND other_label = 0
),
answers AS (
    SELECT a.id AS other_id, first(b.id ORDER BY list_distance(a.features, b.features), b.id) AS id
    FROM usable a JOIN usable b ON a.id <> b.id
    WHERE a.id IN (SELECT other_id FROM offers) GROUP BY a.id
)
SELECT id AS fraud_id, other_id, distance FROM offers JOIN answers USING (id, other_id)"""
