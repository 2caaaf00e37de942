"""Tasks recomputed after executor loss must be consistent with the remaining shuffle output."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents_table, edge_case_rows, random_prose
from tests.support import assert_survives_shuffle_loss
from tollscope.llm.merkle_manifest import MerkleManifest
from tollscope.llm.near_dedup import near_duplicate_groups
from tollscope.llm.packing import pack_documents
from tollscope.llm.sentence_pieces import encode_pieces
from tollscope.llm.substring_dedup import repeated_passages
from tollscope.llm.token_alignment import TokenAlignment

BLOCK_BYTES = 8000
OPERATORS = {
    "passages": partial(repeated_passages, block_bytes=BLOCK_BYTES),
    "near_duplicates": near_duplicate_groups,
    "packing": partial(pack_documents, block_bytes=BLOCK_BYTES),
    "pieces": partial(encode_pieces, block_bytes=BLOCK_BYTES),
    "manifest": lambda df: MerkleManifest.build(df, fields=df.columns).verify(),
    "alignment": lambda df: TokenAlignment(
        df, F.col("groups"), block_bytes=BLOCK_BYTES
    ).measures(),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, name):
    documents = [
        (doc_id, f"{random_prose(doc_id % 50, 60)} {random_prose(doc_id % 7, 30)}")
        for doc_id in range(60)
    ]
    documents += [*edge_case_rows()[:5], *30 * [(70, random_prose("repeated", 40))]]
    df = (
        documents_table(spark, documents)
        .withColumn("lang", F.col("doc_id") % 3)
        .repartition(4)
    )
    assert_survives_shuffle_loss(spark, partial(OPERATORS[name], df))
