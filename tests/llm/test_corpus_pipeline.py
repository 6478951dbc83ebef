"""End-to-end tests of the corpus pipeline. The injected bad records and secret token are synthetic."""

import numpy as np

import corpus_pipeline
from hirelake.llm.packing import TOKEN_ID_DTYPE
from tests.comparing import collect_mapping, collect_sorted_tuples, values
from tests.llm.corpus import (
    DOCUMENTS,
    SYLLABLES,
    export_table,
    prose,
    make_df_with_colliding_columns,
)
from tests.llm.test_bpe import REFERENCE_TOKENIZER

SECRET_TOKEN = "5f1c9e2a7b3d48e6a0c1f9d2b7e4a863"


def test_each_stage_removes_only_its_target_cases(spark, tmp_path):
    clean_rows = [
        {"doc_id": n, "text": prose(n, 150, lang), "lang": lang}
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    bad_texts = {
        100: None,
        101: prose(101).replace(" ", " | "),
        102: prose(102).translate(str.maketrans("adeghilnorstwy", "адегхилнорствы")),
        103: clean_rows[0]["text"] + " ow",
        104: f'{prose(104, 20_000)} token = "{SECRET_TOKEN}"',
    }
    rows = [
        *clean_rows,
        clean_rows[1],
        *({"doc_id": doc_id, "text": text} for doc_id, text in bad_texts.items()),
    ]
    stage_dfs = [make_df_with_colliding_columns(DOCUMENTS, rows)]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], "").write.parquet(str(tmp_path / name))
        stage_dfs.append(spark.read.parquet(str(tmp_path / name)))
    (
        input_df,
        quality_filtered_df,
        language_filtered_df,
        deduplicated_df,
        masked_df,
        pieces_df,
    ) = stage_dfs

    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:-1])
    assert values(quality_filtered_df, "doc_id") == [0, 1, *range(1, 60), 102, 103, 104]
    assert values(language_filtered_df, "doc_id") == [0, 1, *range(1, 60), 103, 104]
    texts = collect_mapping(deduplicated_df, "doc_id", "text")
    assert list(texts) == [*range(60), 104]

    texts[104] = texts[104].replace(SECRET_TOKEN, "[SECRET]")
    assert collect_sorted_tuples(masked_df, "doc_id", "text", "n_chars") == [
        (d, t, len(t)) for d, t in texts.items()
    ]
    ids = b"".join(
        ids for _, _, ids in collect_sorted_tuples(pieces_df, "doc_id", "start", "ids")
    )
    assert REFERENCE_TOKENIZER.decode(
        np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
    ) == "!".join([*texts.values(), ""])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, export_table(tmp_path, DOCUMENTS, []))
    assert pieces_df.isEmpty() and "sequence_id" in pieces_df.columns
