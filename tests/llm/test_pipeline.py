"""Test that each pipeline stage removes only the defects it targets. All texts are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from hitmill.llm.tables import SCHEMAS, read_table
from hitmill.sources.scratch import CHECKPOINT_SETTING, materialize
from tests.llm import corpus


def write_tables(spark, folder, **tables):
    for name in ("documents", "labels", "benchmark"):
        df = corpus.table(spark, SCHEMAS[name], tables.get(name, []), partitions=2)
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(15)
    texts = {
        i: corpus.generate_random_text(rng, rng.randint(100, 400)) for i in range(300)
    }
    junk_ids = set(range(0, 300, 10))
    toxic_ids = set(range(1, 300, 10))
    texts |= {i: texts[i].replace(" ", "### ") for i in junk_ids}
    texts |= {i: texts[i] + " zorblat" * 4 for i in toxic_ids}
    passage, quotation, question = (
        corpus.generate_random_text(rng, word_count) for word_count in (51, 20, 30)
    )
    texts |= {
        300: texts[202],
        301: texts[203].capitalize().replace(" ", "\n", 3),
        302: f"{corpus.generate_random_text(rng, 200)} {passage} {corpus.generate_random_text(rng, 5)} {quotation}",
        303: f"{passage}\n{corpus.generate_random_text(rng, 200)} {quotation}",
        304: " ".join(texts[204].split()[:60]),
        305: f"{corpus.generate_random_text(rng, 100)} {question}",
        306: corpus.generate_random_text(rng, 350_000),
        307: None,
        308: "",
    }
    rows = [
        (i, text, None, [None, "a", "b"][i % 3], len(text or ""))
        for i, text in texts.items()
    ]
    labels = [(i, int(i not in junk_ids), int(i in toxic_ids)) for i in range(200)]
    data_dir = write_tables(
        spark,
        tmp_path,
        documents=rows + [rows[2]],
        labels=labels,
        benchmark=[(1, question)],
    )

    conflicting_columns = ("kept", "n_words", "size", "fingerprint", "_own")
    docs = corpus.with_conflicting_columns(
        read_table(spark, data_dir, "documents"), *conflicting_columns
    )
    dropped_per_stage, remaining_ids = [], set(texts)
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        result = materialize(stage(spark, docs, data_dir), name)
        assert result.dtypes == docs.dtypes
        docs, retained_rows = result, result.collect()
        corpus.assert_conflicting_columns_preserved(retained_rows, *conflicting_columns)
        dropped_per_stage.append(
            remaining_ids - {row.doc_id for row in retained_rows} - {307, 308}
        )
        remaining_ids -= dropped_per_stage[-1]
    assert dropped_per_stage == [junk_ids | toxic_ids, {300, 301}, {304}, {305}]
    texts[303] = texts[303].removeprefix(f"{passage}\n")
    assert all(
        (r.text, r.n_chars) == (texts[r.doc_id], len(r.text or ""))
        for r in retained_rows
    )
    assert len(retained_rows) == len({row.doc_id for row in retained_rows})

    mixed_rows = corpus_pipeline.mix_to_weights(
        spark, docs.filter("doc_id != 306"), data_dir
    ).collect()
    word_counts = {
        row.doc_id: len(corpus.split_words(row.text))
        for row in retained_rows
        if row.doc_id != 306
    }
    sampled_word_count = sum(word_counts[row.doc_id] for row in mixed_rows)
    assert sampled_word_count == pytest.approx(
        1.5 * sum(word_counts.values()), rel=0.02
    )
    assert set(Counter(row.doc_id for row in mixed_rows).values()) == {1, 2}
    corpus.assert_conflicting_columns_preserved(mixed_rows, *conflicting_columns)


def test_run_on_sample_corpus_cleans_up_intermediate_checkpoints(
    spark, small_tables, settings, tmp_path
):
    settings("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    settings(CHECKPOINT_SETTING, str(tmp_path))
    mixed_df = corpus_pipeline.run(spark, small_tables)
    assert len({path.parent for path in tmp_path.rglob("*.parquet")}) == 1
    assert mixed_df.columns == [
        *read_table(spark, small_tables, "documents").columns,
        "epoch",
    ]
    first_epoch_texts = [row.text for row in mixed_df.filter("epoch = 1").collect()]
    assert len(set(first_epoch_texts)) == len(first_epoch_texts) > 80


def test_run_on_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path)).collect() == []
