import base64
import os
from pathlib import Path
import random
import subprocess
import sys

from hypothesis import given, settings
from hypothesis import strategies as st
import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
import pytest
import regex
import tiktoken

from tallyfolio.llm.arrays import IntHashTable, list_array
from tallyfolio.llm.bpe import BytePairCodec, decode, encode
from tallyfolio.llm.pieces import SPLIT_PATTERN, split_pieces
from tallyfolio.llm.queries import load_production_codec
from tallyfolio.llm.token_counts import WordPieceCounter, count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, generate_text, split_words
from tests.support import records

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}
PIECES = st.sets(st.text("abé", min_size=1, max_size=4), max_size=25)


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return load_production_codec()


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def count_greedy_tokens(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int:
    count = pos = 0
    while pos < len(word):
        match_lengths = [
            n
            for n in range(1, 9)
            if word[pos : pos + n] in (continuation_pieces if pos else initial_pieces)
        ]
        if not match_lengths:
            return 0
        count, pos = count + 1, pos + max(match_lengths)
    return count


@given(
    st.dictionaries(st.integers(0, 2**62), st.integers(0, 1000)),
    st.lists(st.integers(0, 2**62)),
)
def test_hash_table_lookups_match_dict(entries, extra_keys):
    table = IntHashTable(
        np.array(list(entries), np.int64), np.array(list(entries.values())), missing=-1
    )
    keys = [*entries, *extra_keys]
    assert table.get(np.array(keys, np.int64)).tolist() == [
        entries.get(key, -1) for key in keys
    ]


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text(" \n\t's1é!"), min_size=1, max_size=20))
def test_token_ids_match_tiktoken(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"'' \n\xa0\x1cstmdlrve1²é!😀", "'ll", "'re", "'ve", "  "])
        ).map("".join)
    )
)
def test_pretokenization_matches_split_regex(texts):
    pieces = list_array(*split_pieces(pa.array(["cut off", *texts])[1:]))
    assert pieces.cast(pa.list_(pa.string())).to_pylist() == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


def test_encoding_matches_tiktoken_for_all_code_points(codec, library):
    chars = [
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    for start in range(0, len(chars), 50_000):
        text = "'s".join(chars[start : start + 50_000])
        assert codec.encode(
            pa.array([text])
        ).flatten().to_numpy().tolist() == library.encode_ordinary(text)


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", max_size=30), min_size=1),
)
def test_matrix_and_heap_merges_match_tiktoken_for_any_rank_order(tokens, words):
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [*words, words[0] * 40]
    assert BytePairCodec(ranks).encode(pa.array(texts)).to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_round_trips_edge_cases_and_long_texts(spark, codec, library):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 400_000),
        generate_text(rng, 3000).replace(" ", ""),
        " " * 5000 + "a" * 20_000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, "twice"), (0, "twice")]
    encoded = encode(
        make_corpus(spark, rows), codec, carry=("text", "odd.name", "token_ids")
    )
    result = records(decode(encoded, codec, carry=encoded.columns))
    assert len(result) == len(rows)
    for row in result:
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert (row["decoded"].decode(), row["odd.name"]) == (
            row["text"] or "",
            "extra",
        )


def test_pickled_task_runs_without_package_or_vocabulary_file(codec, tmp_path):
    script = "import pickle, sys; sys.modules['tallyfolio'] = None; print(pickle.load(sys.stdin.buffer)())"
    pickled_task = cloudpickle.dumps(
        lambda: codec.encode(pa.array(["hello worlds"])).to_pylist()
    )
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_task,
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert result.stdout.strip() == b"[[31373, 11621]]"


def test_null_and_unknown_ids_decode_to_null(codec):
    token_ids = pa.array(
        [None, [], [64], [64, None], [-1], [10**6]], pa.list_(pa.int32())
    )
    assert codec.decode(token_ids).to_pylist() == [None, b"", b"a", None, None, None]


@settings(deadline=None)
@given(PIECES, PIECES, st.lists(st.text("abé", min_size=1, max_size=12), min_size=1))
def test_wordpiece_counts_equal_greedy_longest_match(
    initial_pieces, continuation_pieces, words
):
    words = [*words, words[0] * 130]
    counts = WordPieceCounter(initial_pieces, continuation_pieces).count(
        pa.array(words)
    )
    assert counts.tolist() == [
        count_greedy_tokens(word, initial_pieces, continuation_pieces) for word in words
    ]


def test_counts_tokens_in_edge_cases_and_long_texts(spark, tmp_path):
    initial_pieces = {"one", "ba", "bade", "de", "ki", "a", "lines"}
    continuation_pieces = {"ba", "de", "ki", "kiki", "deba", "aaa", "a"}
    (tmp_path / "vocab.txt").write_text(
        "\n".join(
            [*initial_pieces, *(f"##{piece}" for piece in continuation_pieces), ""]
        )
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(0), 50_000, "ba de ki lo"),
        "a" * 200_000,
    ]
    rows = [*enumerate(texts), (None, "bade"), (0, "ba ba"), (0, "ba ba")]
    counter = WordPieceCounter.from_vocabulary_file(str(tmp_path / "vocab.txt"))
    result = count_tokens(make_corpus(spark, rows), counter, carry=("text",)).collect()
    assert len(result) == len(rows)
    for text, *actual in result:
        counts = [
            count_greedy_tokens(word, initial_pieces, continuation_pieces)
            for word in split_words(text)
        ]
        assert actual == [len(counts), sum(counts) + counts.count(0), counts.count(0)]
