"""The steps from raw documents to packed sequences, on odd rows and on empty tables."""

from __future__ import annotations

import pytest

from storewise.llm import stages
from tests.llm.test_text_operators import empty, odd, odd_texts, prose

__all__ = ["empty", "odd"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, prose(2, 400)[:600])], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


KEEPING = [stages.drop_unknown_languages, stages.keep_one_of_near_duplicates, stages.drop_contaminated,
           stages.mask_document_secrets]


@pytest.mark.parametrize("stage", KEEPING)
def test_stages_keep_the_columns(spark, odd, empty, folder, stage):
    assert stage(spark, odd, folder).columns == odd.columns
    assert stage(spark, empty, folder).count() == 0


def test_what_the_stages_keep(spark, odd, folder):
    def ids(stage):
        return sorted((r.doc_id is None, r.doc_id or 0) for r in stage(spark, odd, folder).select("doc_id").collect())

    every = sorted((i is None, i or 0) for i, _ in odd_texts())
    assert ids(stages.drop_unknown_languages) == [x for x in every if x[1] not in (5, 6, 7, 12)][:-1]
    unique = [i for _, i in ids(stages.keep_one_of_near_duplicates) if i != 3]  # 3 differs from 1 by a word
    assert unique == [1, 4, 5, 8, 9, 10, 11, 11, 12]
    assert ids(stages.drop_contaminated) == [x for x in every if x[1] != 4][:-1]
    assert ids(stages.mask_document_secrets) == every
    assert stages.pack_for_training(spark, odd, folder).select("doc_id").distinct().count() == 13
