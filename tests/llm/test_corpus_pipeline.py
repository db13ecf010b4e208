import corpus_pipeline
from rarescreen.llm.corpus import stored
from rarescreen.sources.tables import read_table
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    collect_sorted,
    with_conflicting_columns,
)
from tests.support import read


def test_each_stage_removes_only_targeted_content(spark, medium_tables):
    labelled = read(medium_tables, "documents").merge(read(medium_tables, "labels"))
    toxic_text = max(
        labelled.text[(labelled.toxic == 1) & (labelled.lang == "en")], key=len
    )
    benchmark_text = read(medium_tables, "benchmark").text[0]
    clean_rows = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(6)]
    long_text = generate_text("original", 3000)
    rows = [
        (doc_id, f"Cookie notice\n{text}") for doc_id, text in clean_rows
    ] + edge_case_rows()
    rows += [
        (10, toxic_text),
        (11, long_text),
        (12, f"{long_text} again"),
        (13, f"{generate_text(13, 50)} {benchmark_text}"),
    ]
    select_exprs = [
        "*",
        "'en' AS lang",
        "'site' AS source",
        "bigint(len(text)) AS n_chars",
    ]
    docs = with_conflicting_columns(documents(spark, rows).selectExpr(*select_exprs))

    non_toxic = [row for row in rows if row[0] != 10]
    without_boilerplate = clean_rows + non_toxic[len(clean_rows) :]
    deduped = {row for row in without_boilerplate if row[0] not in (12, 901, 902, None)}
    decontaminated = [row for row in deduped if row[0] != 13]
    *filters, (_, pack) = corpus_pipeline.PIPELINE_STAGES
    for (name, stage), expected in zip(
        filters, [non_toxic, without_boilerplate, deduped, decontaminated], strict=True
    ):
        result = stored(stage(spark, docs, medium_tables), name)
        assert result.dtypes == docs.dtypes
        assert collect_sorted(result, "doc_id", "text") == sort_rows(expected), name
        assert result.filter("NOT n_chars <=> len(text) OR row != 'extra'").isEmpty()
        docs = result
    first_chunks = pack(spark, docs, medium_tables).filter("start = 0")
    assert collect_sorted(first_chunks, "doc_id") == sort_rows(
        row[:1] for row in decontaminated
    )


def test_every_stage_handles_empty_input(spark, small_tables):
    empty_df = read_table(spark, small_tables, "documents").filter("doc_id < 0")
    assert all(
        stage(spark, empty_df, small_tables).isEmpty()
        for _, stage in corpus_pipeline.PIPELINE_STAGES
    )


def test_pipeline_packs_most_documents_without_duplicates(spark, small_tables):
    docs = read(small_tables, "documents")
    packed_rows = (
        corpus_pipeline.run(spark, small_tables).select("doc_id").distinct().collect()
    )
    texts = docs.text[docs.doc_id.isin([row.doc_id for row in packed_rows])]
    assert texts.is_unique and 0.7 * len(docs) < len(texts) < len(docs)
