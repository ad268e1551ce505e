import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from sessionweave.llm import queries
from sessionweave.llm.bpe import (
    DEFAULT_RANKS_FILE,
    SPLIT_PATTERN,
    Tokenizer,
    Vocabulary,
)
from tests.llm.support import DOCUMENT_SCHEMA, get_physical_plan

BYTES = [bytes([byte]) for byte in range(256)]


def read_rank_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def build_tiktoken_encoder(name=DEFAULT_RANKS_FILE):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, read_rank_file(name).splitlines())
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("name", [DEFAULT_RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(name):
    rng = random.Random(0)
    parts = [
        *"aaeinst'  \n\t\r\x00\x1c\x85\u00a0\u2028é\u0301ß中😀²٣0!.-",
        "'ll",
        "'S",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(parts[: rng.randint(1, len(parts))], k=rng.randint(0, 60)))
        for _ in range(2000)
    ]
    texts += ["a" * 5001, "".join(map(chr, range(0x800)))]
    vocabulary = Vocabulary.parse(read_rank_file(name))
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(build_tiktoken_encoder(name), texts))
    assert vocabulary.decode(ids[1:]).to_pylist() == [
        text.encode() for text in texts[1:]
    ]


def test_encode_merges_leftmost_pair_first_and_keeps_whole_token_matches():
    vocabulary = Vocabulary([*BYTES, b"aa", b"xyz"])
    assert vocabulary.encode(pa.array(["aaa", "xyz", "xyzz"])).to_pylist() == [
        [256, 97],
        [257],
        [120, 121, 122, 122],
    ]


def test_rejects_incomplete_vocabulary():
    with pytest.raises(ValueError, match="no token"):
        Vocabulary(BYTES[1:])
    with pytest.raises(ValueError, match="gap"):
        Vocabulary.parse(b"YQ== 1\n")


def test_tokenizer_handles_edge_case_rows(spark):
    tokenizer = Tokenizer.load(spark)
    docs_df = spark.createDataFrame(
        [(None, None), (1, ""), (2, "a"), (2, "a"), (3, " word" * 300_000)],
        DOCUMENT_SCHEMA,
    )
    invalid_utf8_df = spark.sql("SELECT 4, CAST(X'FF' AS STRING)")
    encoded_df = docs_df.union(invalid_utf8_df).select(
        tokenizer.encode(F.col("text")).alias("ids")
    )
    decoded = [
        row[0]
        for row in encoded_df.select(
            tokenizer.decode(F.col("ids")).cast("string")
        ).collect()
    ]
    assert decoded == ["", "", "a", "a", " word" * 300_000, "\ufffd"]
    assert encoded_df.limit(0).isEmpty()

    ids_df = spark.createDataFrame(
        zip([None, [None], [-1], [64, 50_256], [], [64]]), "ids array<int>"
    ).coalesce(1)
    assert [
        row[0] for row in ids_df.select(tokenizer.decode(F.col("ids"))).collect()
    ] == [*[None] * 4, b"", b"a"]


def test_report_matches_tiktoken_on_corpus(spark, small):
    encode, expected = build_tiktoken_encoder(), []
    for doc in sorted(queries.read_table(spark, small, "documents").collect()):
        ids = encode(doc.text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), doc.text.encode())
        )
        expected.append((doc.doc_id, len(ids), *digests))
    report_df = queries.token_round_trip(spark, small)
    assert sorted(report_df.collect()) == expected
    assert get_physical_plan(report_df).count("makeValid") == 1
