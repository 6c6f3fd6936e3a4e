"""The corpus pipeline over a small table with copies, odd rows and shared ids."""

import os
import random

import numpy as np

import corpus_pipeline
from linkrank.llm import bpe
from linkrank.llm.queries import RANKS_FILE


def prose(seed, words=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeilmnorst", k=rng.randrange(3, 9))) for _ in range(words)) + "."


def test_all_stages(spark, tmp_path):
    near = prose(1).replace(prose(1).split()[40], "changed")
    rows = [(1, prose(1), "a"), (2, prose(1).upper(), "a"), (3, near, "b"), (4, None, "a"), (5, "", None), (6, "too short", "a"),
            (7, "same words here " * 30, "b"), (8, prose(8), None), (9, prose(9), "b"), (9, prose(10), "b"), (9, prose(1), "a"),
            (None, prose(11), "a"), (None, prose(12), "c"), (2 ** 60 + 1, prose(13), "c"), (2 ** 60 + 3, prose(14), "c")]
    columns = "doc_id bigint, text string, source string, row long, doc string, kept boolean, ids string"
    folder = str(tmp_path)
    spark.createDataFrame([(*r, 7, "own", False, "x") for r in rows], columns).write.parquet(f"{folder}/documents.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        kept.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        left.append(sorted((r.text for r in docs.collect())))
        assert {(r.row, r.doc, r.kept, r.ids) for r in docs.collect()} == {(7, "own", False, "x")}
    good, exact, distinct, mixed = left
    unique = [prose(i) for i in range(8, 15)]
    assert good == sorted([prose(1), prose(1), prose(1).upper(), near, *unique])
    assert exact == sorted([prose(1), near, *unique])
    assert len(distinct) == len(unique) + 1 and set(unique) < set(distinct)
    assert mixed and set(mixed) <= set(distinct)

    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert sorted(bpe.decode_ids(np.array(r.ids), ranks).decode() for r in tokens) == mixed


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
