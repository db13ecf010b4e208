import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from rarescreen.llm.queries import toxicity_scores
from rarescreen.llm.toxicity import Ftrl, NgramHasher, fit_toxicity
from rarescreen.runtime import create_small_table
from tests.llm.samples import (
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read, roc_auc, to_pandas

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_ftrl_matches_published_update_rule():
    rng = np.random.default_rng(0)
    learner = Ftrl(alpha=0.3, l1=2, l2=0.5, epochs=1)
    examples = [np.unique(rng.integers(60, size=6)) for _ in range(300)]
    labels = [int(example[0] < 4) for example in examples]
    z, n = defaultdict(float), defaultdict(float)

    def get_weight(i):
        denominator = (learner.beta + math.sqrt(n[i])) / learner.alpha + learner.l2
        return (
            0
            if abs(z[i]) <= learner.l1
            else -(z[i] - math.copysign(learner.l1, z[i])) / denominator
        )

    for index in np.random.default_rng(learner.seed).permutation(300):
        g = 1 / (1 + math.exp(-sum(map(get_weight, examples[index])))) - labels[index]
        for i in examples[index]:
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / learner.alpha * get_weight(i)
            n[i] += g * g
    weights = learner.fit(examples, labels, 60)
    assert weights == pytest.approx([get_weight(i) for i in range(60)], abs=1e-4)
    assert (
        list(weights == 0) == [get_weight(i) == 0 for i in range(60)]
        and not weights.all()
    )


def test_hasher_extracts_unigrams_bigrams_and_skip_grams_per_text():
    lowercase, mixed_case, empty = NgramHasher().of(
        [b"a b c \xc3\xa9", "A, b; c É!".encode(), b""]
    )
    assert len(lowercase) == 1 + 4 + 3 + (2 + 1)
    assert lowercase.tolist() == mixed_case.tolist() and empty.tolist() == [0]


def test_stem_features_count_distinct_words_per_text():
    # Synthetic words with the stem "zörp", including duplicates and the bare stem.
    texts = [
        "zörp zörped zörped zörping zörpish zörpily",
        "",
        "zörped",
        generate_text(3, 400),
    ]
    encoded = [text.encode() for text in texts]
    stem_hasher = NgramHasher(bits=24, stems=(4, 5))
    base_hasher = NgramHasher(bits=24, stems=())
    for text, features, base_features in zip(
        texts, stem_hasher.of(encoded), base_hasher.of(encoded), strict=True
    ):
        stem_counts = Counter(
            word[:n] for word in set(text.split()) for n in (4, 5) if len(word) > n
        )
        expected = sum(
            count >= threshold
            for count in stem_counts.values()
            for threshold in (1, 2, 4)
        )
        assert (
            set(base_features) <= set(features)
            and len(features) == len(base_features) + expected
        )
        assert features.tolist() == next(stem_hasher.of([text.encode()])).tolist()


def test_drops_documents_with_unseen_forms_of_toxic_stem(spark):
    # A synthetic toxic word with a different suffix in every document.
    texts = [
        f"{generate_text(n, 20)} {'plain' if n % 4 else 'zorpa'}{n:x}x"
        for n in range(400)
    ]
    labels_df = create_small_table(
        spark, [(n, int(n % 4 == 0)) for n in range(300)], LABEL_SCHEMA
    )
    docs_df = documents(spark, [*enumerate(texts)])
    filtered_df = (
        fit_toxicity(docs_df, labels_df).drop_toxic(docs_df).where("doc_id >= 300")
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(300, 400) if n % 4
    ]


def test_classifies_held_out_documents(spark, medium_tables):
    scores = to_pandas(toxicity_scores(spark, medium_tables))
    assert sorted(scores.doc_id) == sorted(read(medium_tables, "documents").doc_id)
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.3)).all() and scores.score.between(
        0, 1
    ).all()
    held_out = scores[scores.held_out].merge(read(medium_tables, "labels"))
    assert roc_auc(held_out.toxic, held_out.score) > 0.85
    assert (held_out.predicted == held_out.toxic).mean() > 0.9


def test_sharded_training_learns_sparse_skip_gram_model_with_edge_case_rows(spark):
    # The synthetic phrase "zorp ... glib" is toxic only in this order, regardless of the middle word.
    def make_text(doc_id):
        first, last = ("zorp", "glib") if doc_id % 4 == 0 else ("glib", "zorp")
        return f"{generate_text(doc_id, 10)} {first} x{doc_id} {last} {generate_text(-doc_id - 1, 10)}"

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(800)] + edge_case_rows()
    label_rows = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(600)]
    label_rows += [(0, 0), (1, None), (None, 1), (2, 7), (5000, 1)]
    label_rows += [(doc_id, 0) for doc_id in (900, 901, 903, 904)]
    docs_df = with_conflicting_columns(documents(spark, rows))
    labels_df = create_small_table(spark, label_rows, LABEL_SCHEMA)
    model = fit_toxicity(docs_df, labels_df, shard_bytes=300_000)
    assert len(model.features) < 50

    scored_df = model.score(docs_df)
    assert scored_df.count() == len(rows) and "Exchange" not in get_physical_plan(
        scored_df
    )
    assert scored_df.where("score IS NULL OR NOT score BETWEEN 0 AND 1").isEmpty()
    filtered_df = model.drop_toxic(docs_df).where("doc_id BETWEEN 600 AND 799")
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(600, 800) if n % 4
    ]

    refit_model = fit_toxicity(docs_df.repartition(5), labels_df, shard_bytes=300_000)
    assert refit_model.weights == pytest.approx(model.weights)


def test_empty_training_set_produces_zero_scores(spark):
    model = fit_toxicity(
        documents(spark, []), create_small_table(spark, [], LABEL_SCHEMA)
    )
    assert model.score(documents(spark, [])).isEmpty()
    assert [
        row.score for row in model.score(documents(spark, ["a", None])).collect()
    ] == [0, 0]
