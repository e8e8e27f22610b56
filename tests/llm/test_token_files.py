import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from portledger.llm.encoding import Encoder
from portledger.llm.stages import TOKENIZER_NAME
from portledger.llm.token_files import describe_documents, write_token_files
from tests.llm.samples import documents, edge_case_rows, make_paragraphs
from tests.support import collect_rows, sort_rows

BYTE_LEVEL_PATH = str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME))
WORD_LEVEL_PATH = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
TOKENIZERS = {
    path: Tokenizer.from_file(path) for path in (BYTE_LEVEL_PATH, WORD_LEVEL_PATH)
}
ENCODERS = {path: Encoder(tokenizer.to_str()) for path, tokenizer in TOKENIZERS.items()}
TEXT_FRAGMENTS = [
    *"   \n\t\xa0\x85\u2003\u3000a'.,é€🙂",
    "the",
    "'s",
    "12",
    "<|endoftext|>",
]


def encode_text(text: str | None, tokenizer_path: str = BYTE_LEVEL_PATH) -> list[int]:
    return TOKENIZERS[tokenizer_path].encode(text or "", add_special_tokens=False).ids


def token_checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@settings(max_examples=500)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)),
    st.sampled_from(list(TOKENIZERS)),
)
def test_deduplicated_word_encoding_matches_full_text_encoding(texts, tokenizer_path):
    encoded = ENCODERS[tokenizer_path].encode(
        pa.array(["sliced off", *texts], pa.string())[1:]
    )
    assert [encoded[n].tolist() for n in range(len(encoded))] == [
        encode_text(text, tokenizer_path) for text in texts
    ]


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_concatenated_part_files_match_corpus_in_doc_id_order(
    spark, tmp_path, end_id, dtype
):
    rows = [((n * 37) % 101 - 50, make_paragraphs(n, n % 4)) for n in range(101)]
    output_dir = tmp_path / "with space"
    write_token_files(
        documents(spark, rows),
        str(output_dir),
        BYTE_LEVEL_PATH,
        end_id,
        part_bytes=2000,
    )

    expected = [[*encode_text(text), end_id] for _, text in sorted(rows)]
    parts = [
        np.fromfile(file, dtype).tolist()
        for file in sorted(output_dir.glob("*.tokens"))
    ]
    assert len(parts) > 10 and sum(parts, []) == sum(expected, [])
    assert [
        np.fromfile(file, "<u8")[-1] for file in sorted(output_dir.glob("*.offsets"))
    ] == list(map(len, parts))
    starts = accumulate(map(len, expected), initial=0)
    assert sorted(collect_rows(describe_documents(spark, str(output_dir)))) == [
        (doc_id, start, len(ids), token_checksum(ids))
        for (doc_id, _), start, ids in zip(sorted(rows), starts, expected)
    ]


def test_writes_all_edge_case_rows(spark, tmp_path):
    write_token_files(
        documents(spark, edge_case_rows()), str(tmp_path), BYTE_LEVEL_PATH, 2
    )
    actual = collect_rows(
        describe_documents(spark, str(tmp_path)).orderBy("start"), "doc_id", "ids_crc32"
    )
    assert [doc_id for doc_id, _ in actual] == [
        None,
        None,
        900,
        901,
        902,
        903,
        903,
        904,
        904,
        2**62,
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, token_checksum([*encode_text(text), 2]))
        for doc_id, text in edge_case_rows()
    )


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), BYTE_LEVEL_PATH, 2)
    assert describe_documents(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, [(1, "text")]), str(tmp_path), BYTE_LEVEL_PATH, 2
        )
