"""Test the built-in corpus queries on empty and sample tables, and each stage of the corpus pipeline."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from roadpulse.llm import queries
from roadpulse.llm.corpus import TABLE_SCHEMAS, sample_by_hash
from roadpulse.plans.registry import expected_sql
from roadpulse.session import staged
from tests.builders import write_parquet_file
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_table,
    generate_prose,
    add_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    simulate_executor_loss,
    rows,
    run_sql,
    require_sample_data_dir,
)

EXPECTED_SCHEMAS = {
    queries.archive_pages: "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    queries.shard_documents: "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint",
    queries.extract_articles: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.mix_documents: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.score_quality: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.find_near_duplicates: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.apply_quality_rules: "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint",
    queries.pseudonymise_documents: "doc_id:bigint,text:string,lang:string,source:string,n_chars:bigint",
    queries.pack_documents: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint",
    corpus_pipeline.run: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint",
}


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory, tokenizer_stem):
    """Map each query to a future of its schema and row count. Run concurrently, as small queries leave cores idle."""
    data_dir = tmp_path_factory.mktemp("empty")
    pq.write_table(make_documents_table([]), data_dir / "documents.parquet")
    write_parquet_file(data_dir / "labels.parquet", "doc_id bigint, quality int", [])
    write_parquet_file(
        data_dir / "pages.parquet", "page_id bigint, url string, html string", []
    )
    embeddings_schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )
    pq.write_table(embeddings_schema.empty_table(), data_dir / "embeddings.parquet")

    def run_query(query):
        result_df = query(spark.newSession(), str(data_dir))
        return result_df.schema.simpleString(), len(result_df.collect())

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            query: pool.submit(run_query, query) for query in reversed(EXPECTED_SCHEMAS)
        }


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_no_rows_with_expected_schema(on_empty_tables, query):
    schema, n_rows = on_empty_tables[query].result()
    assert schema.startswith(f"struct<{EXPECTED_SCHEMAS[query]}") and n_rows == 0


@pytest.mark.parametrize("query", [queries.archive_pages, queries.find_near_duplicates])
def test_query_matches_reference_sql(spark, query):
    data_dir = require_sample_data_dir("sf0.001")
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet") for name in TABLE_SCHEMAS
    }
    expected = run_sql(expected_sql(query), data_dir, **tables)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir).toArrow(), expected)


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    ids_df = spark.range(3000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 0 ELSE id END AS doc_id"
    )
    sample = rows(sample_by_hash(ids_df, "doc_id", 100))
    assert len(sample) == 100 and sample == rows(
        sample_by_hash(ids_df.repartition(7), "doc_id", 100)
    )


def test_warns_when_using_public_default_key(spark, recwarn):
    session = spark.newSession()
    # The email address and secret are synthetic test data.
    documents_df = make_documents_df(session, [(1, "jo.1@example.com")])
    with pytest.warns(UserWarning, match="anyone can undo"):
        default_key_rows = rows(queries.with_pseudonyms(documents_df), "text")
    session.conf.set(queries.PSEUDONYM_SECRET, "made-up secret")
    assert rows(queries.with_pseudonyms(documents_df), "text") != default_key_rows
    assert not [
        warning for warning in recwarn if "anyone can undo" in str(warning.message)
    ]


def test_pipeline_stages_produce_expected_output_after_executor_loss(
    spark, monkeypatch, tokenizer_stem
):
    dataframe_class = type(spark.range(0))
    original_checkpoint = dataframe_class.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_class, "checkpoint", checkpoint_with_executor_loss)
    rng = Random(12)
    texts = [generate_prose(rng, rng.randint(80, 500)) for _ in range(60)]
    # The email address and corrupted text are synthetic test data.
    texts[0] += " Write to jo.1@example.com today."
    texts_to_drop = [
        texts[1] + " The end.",
        texts[2],
        texts[3].replace(" ", "$$$ "),
        *EDGE_CASE_TEXTS,
    ]
    input_rows = [
        (i, text, "en", ("a", "b", None)[i % 3])
        for i, text in enumerate(texts + texts_to_drop)
    ]
    documents_df = add_conflicting_columns(
        make_documents_df(spark, input_rows + input_rows[5:6]), "kept", "size"
    )
    stage_dfs = []
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(documents_df := staged(stage(spark, documents_df, ""), name))
    assert all(
        stage_df.columns == list(TABLE_SCHEMAS["documents"])
        for stage_df in stage_dfs[:-1]
    )

    filtered, deduplicated, pseudonymised, mixed = (
        rows(stage_df, "doc_id", "text") for stage_df in stage_dfs[:-1]
    )
    assert [doc_id for doc_id, _ in filtered] == sorted(
        [*range(62), 5]
    ) and deduplicated == list(enumerate(texts))
    assert (
        pseudonymised[1:] == deduplicated[1:]
        and "jo.1@" not in pseudonymised[0][1]
        and len(pseudonymised[0][1]) == len(texts[0])
    )
    assert set(mixed) < set(pseudonymised) and max(Counter(mixed).values()) == 2
    word_counts = [
        sum(len(text.split()) for _, text in stage_rows)
        for stage_rows in (pseudonymised, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.03)
    assert rows(documents_df.filter("piece = 0"), "doc_id") == [
        row[:1] for row in mixed
    ]
