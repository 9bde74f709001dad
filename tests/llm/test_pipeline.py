"""Test the five-stage corpus pipeline end to end."""

from random import Random

import corpus_pipeline
from hydrostar.llm.corpus import read_table, write_and_reload
from tests.compare import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_random_text


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = Random(1)
    english = {doc_id: make_random_text(rng, 60, "abcd") for doc_id in range(300)}
    german = {doc_id: make_random_text(rng, 60, "efgh") for doc_id in range(300, 340)}
    # The insult is made up for the test.
    toxic = {
        doc_id: make_random_text(rng, 40, "abcd") + " zorgwump"
        for doc_id in range(400, 440)
    }
    exact_duplicates = {500: english[0].replace(" ", "", 1), 501: english[1]}
    near_duplicates = {600: english[2] + " end", 601: english[2].upper()}
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, start=700))
    rows = [
        *(
            english | german | toxic | exact_duplicates | near_duplicates | edge_cases
        ).items(),
        (3, english[3]),
        (None, "x"),
    ]
    input_df = documents(spark, rows).selectExpr(
        "*", "if(doc_id div 100 = 3, 'de', 'en') as lang"
    )
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.range(440).selectExpr(
        "id as doc_id", "1 as quality", "int(id >= 400) as toxic"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    docs_df, ids_by_stage = read_table(spark, tmp_path, "documents"), [
        {doc_id for doc_id, _ in rows}
    ]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        docs_df = write_and_reload(stage(spark, docs_df, str(tmp_path)))
        ids_by_stage.append(
            {doc_id for doc_id, in collect_rows(docs_df.select("doc_id"))}
        )
    removed_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert removed_ids[:3] == [
        set(toxic),
        {*exact_duplicates, 700, 701, None},
        set(near_duplicates),
    ]
    assert (
        2.3
        < len(ids_by_stage[4] & english.keys()) / len(ids_by_stage[4] & german.keys())
        < 3.7
    )
    assert not removed_ids[4] and docs_df.count() == len(ids_by_stage[4])


def test_empty_tables(spark, sample_data, tmp_path):
    for name in ("documents", "labels"):
        empty_df = read_table(spark, sample_data / "sf0.001", name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert not collect_rows(corpus_pipeline.run(spark, str(tmp_path)))
