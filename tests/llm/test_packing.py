import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rarescreen.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    build_instruction_examples,
    pack_examples,
    place_by_dot_product,
)
from rarescreen.llm.queries import (
    INSTRUCTION_LIMITS,
    VOCABULARY,
    packed_documents,
    packed_instruction_examples,
)
from rarescreen.llm.tokens import TextEncoder, tokenizer_path
from rarescreen.runtime import create_small_table
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import read, to_pandas

EDGE_CASE_FRAGMENTS = [" ", "\n", "'s", "<|endoftext|>", "ab" * 1500, " " * 3000]


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(tokenizer_path(VOCABULARY))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path(VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def brute_force_chunks(rows, tokenize):
    for doc_id, text in rows:
        ids = [*tokenize(text), 0]
        for start in range(0, len(ids), 1024):
            yield doc_id, start, len(ids), as_bytes(ids[start : start + 1024])


def assert_packed_within_limits(limits, chunks):
    for _, sequence in chunks.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == list(sequence.length.cumsum() - sequence.length)
        assert (
            sequence.length.sum() <= limits.tokens and len(sequence) <= limits.segments
        )
        assert sequence.loss_tokens.sum() <= limits.loss_tokens


def test_packs_every_token_exactly_once_with_little_padding(
    spark, medium_tables, ids_of
):
    docs = read(medium_tables, "documents")
    chunks = to_pandas(packed_documents(spark, medium_tables))
    expected = brute_force_chunks(zip(docs.doc_id, docs.text), ids_of)
    actual = zip(
        chunks.doc_id, chunks.start, chunks.doc_tokens, chunks.length, chunks.ids_crc32
    )
    assert sorted(actual) == sorted(
        (*metadata, len(ids) // 4, zlib.crc32(ids)) for *metadata, ids in expected
    )
    assert_packed_within_limits(SequenceLimits(), chunks)
    assert chunks.length.sum() / chunks.sequence_id.nunique() > 0.98 * 1024


def test_edge_case_packing_is_independent_of_order_and_partitioning(
    spark, encoder, ids_of
):
    rows = edge_case_rows() + [(1, "")] * 200
    df = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_examples(df, encoder, pool_bytes=50_000)
    actual = collect_sorted(packed_df, "doc_id", "start", "doc_tokens", "token_ids")
    assert actual == sort_rows(brute_force_chunks(rows, ids_of))
    assert_packed_within_limits(SequenceLimits(), to_pandas(packed_df))
    repacked_df = pack_examples(
        documents(spark, rows[::-1]).repartition(3), encoder, pool_bytes=50_000
    )
    assert collect_sorted(repacked_df) == collect_sorted(packed_df)
    assert pack_examples(documents(spark, []), encoder).isEmpty()


def test_instruction_packing_respects_all_limits_and_masks_prompts(
    spark, encoder, ids_of
):
    rng = random.Random(0)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=48)
    rows = [
        (
            n,
            generate_text(f"p{n}", rng.choice([0, 1, 5, 50])) or None,
            generate_text(n, rng.choice([1, 2, 20])),
        )
        for n in range(200)
    ]
    df = create_small_table(spark, rows, "doc_id bigint, question string, text string")
    packed_df = pack_examples(df, encoder, limits, prompt_col="question")
    chunks = to_pandas(packed_df).sort_values(["doc_id", "start"])
    assert_packed_within_limits(limits, chunks)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for (_, doc_chunks), (_, prompt, answer) in zip(
        chunks.groupby("doc_id"), rows, strict=True
    ):
        ids, mask = [], []
        for chunk in doc_chunks.itertuples():
            sequence = sequences[chunk.sequence_id]
            span = slice(chunk.offset, chunk.offset + chunk.length)
            ids += np.frombuffer(sequence.token_ids, "<u4")[span].tolist()
            mask += sequence.loss_mask[span]
        assert ids == [*ids_of(prompt), *ids_of(answer), 0]
        assert mask == [False] * len(ids_of(prompt)) + [True] * (
            len(ids_of(answer)) + 1
        )


def test_conversations_reach_token_and_loss_limits_without_truncation(
    spark, medium_tables, ids_of
):
    turns = list(read(medium_tables, "conversations").itertuples())
    prompts = {(t.conv_id, t.turn + 1): t.text for t in turns if t.role == "user"}
    answers = [t for t in turns if t.role == "assistant"]
    loss_tokens = sum(len(ids_of(t.text)) + 1 for t in answers)
    prompt_tokens = sum(len(ids_of(prompts.get((t.conv_id, t.turn)))) for t in answers)

    chunks = to_pandas(packed_instruction_examples(spark, medium_tables))
    assert_packed_within_limits(INSTRUCTION_LIMITS, chunks)
    assert chunks.exchange_id.nunique() == len(answers)
    assert chunks.loss_tokens.sum() == loss_tokens
    assert chunks.length.sum() == loss_tokens + prompt_tokens
    sequences = chunks.groupby("sequence_id")
    assert sequences.length.sum().max() == INSTRUCTION_LIMITS.tokens
    assert sequences.loss_tokens.sum().max() == INSTRUCTION_LIMITS.loss_tokens


def test_short_examples_reach_segment_limit(spark, tmp_path):
    # These conversation turns are synthetic.
    turns = spark.range(40).selectExpr(
        "id conv_id", "1 turn", "'assistant' role", "'yes' text"
    )
    turns.write.parquet(str(tmp_path / "conversations.parquet"))
    chunks = to_pandas(packed_instruction_examples(spark, str(tmp_path)))
    assert set(chunks.groupby("sequence_id").size()) == {INSTRUCTION_LIMITS.segments}


def test_builds_one_example_per_answer_regardless_of_previous_turn(spark):
    # These conversation turns are synthetic.
    rows = [(1, 0, "user", "b?"), (1, 0, "user", "a?"), (1, 1, "assistant", "yes")]
    rows += [
        (1, 2, "assistant", None),
        (2, 0, "system", "s"),
        *[(2, 1, "assistant", "")] * 2,
    ]
    rows += [
        (None, 0, "user", "c?"),
        (None, 1, "assistant", "no"),
        (3, None, "assistant", "x"),
    ]
    schema = "conv_id bigint, turn bigint, role string, text string"
    df = with_conflicting_columns(
        create_small_table(spark, [*rows, (4, 0, None, "y")], schema)
    )
    assert collect_sorted(
        build_instruction_examples(df.selectExpr("*", "'extra' AS prompt"))
    ) == sort_rows(
        [(1, 1, "yes", "a?"), (1, 2, None, None), (2, 1, "", None), (2, 1, "", None)]
        + [(None, 1, "no", None), (3, None, "x", None)]
    )
    assert build_instruction_examples(create_small_table(spark, [], schema)).isEmpty()


def test_dot_product_placement_pairs_high_and_low_loss_token_counts():
    tokens = np.array([40] * 10 + [60] * 10)
    loss_tokens = np.array([40] * 10 + [10] * 10)
    sequence_ids, _ = place_by_dot_product(
        tokens, loss_tokens, SequenceLimits(100, 8, 50)
    )
    assert sorted(sequence_ids[:10]) == sorted(sequence_ids[10:]) == list(range(10))


def test_placement_selects_largest_weighted_dot_product():
    rng = np.random.default_rng(0)
    capacity = np.array([997, 5, 401])
    tokens = rng.permutation(600)[:80] + 1
    demands = np.stack(
        [tokens, np.ones(80, int), rng.integers(tokens.clip(max=401))], axis=1
    )
    demand_ratios = demands / capacity
    unassigned = list(range(80))
    expected = {}
    for sequence_id in range(80):
        free_capacity = capacity.copy()
        while candidates := [
            i for i in unassigned if (demands[i] <= free_capacity).all()
        ]:
            best = max(
                candidates,
                key=lambda i: demand_ratios.mean(axis=0)
                * demand_ratios[i]
                @ (free_capacity / capacity),
            )
            expected[best], free_capacity = sequence_id, free_capacity - demands[best]
            unassigned.remove(best)
    sequence_ids, _ = place_by_dot_product(
        tokens, demands[:, 2], SequenceLimits(*capacity)
    )
    assert dict(enumerate(sequence_ids)) == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text() | st.sampled_from(EDGE_CASE_FRAGMENTS)))
def test_fast_encoder_matches_reference_tokenizer(encoder, ids_of, parts):
    assert encoder.encode("".join(parts)).tolist() == ids_of("".join(parts))


def test_other_vocabulary_type_falls_back_to_generic_encoder():
    path = tokenizer_path("word_bpe_49k.json")
    text = "Made-up  TEXT here"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert TextEncoder(path).encode(text).tolist() == expected
