import os
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quotelake.llm import queries
from quotelake.llm.packing import PackingConfig, first_fit, pack_pieces, pack_sequences
from quotelake.llm.tables import read_corpus_table
from quotelake.llm.tokens import TextEncoder
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows


def read_tokenizer_definition(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


def reference_token_ids(texts, name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_sequence_lengths(pieces):
    """Return each sequence's token count, asserting that its pieces are contiguous and non-empty."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    parts = [*" \n\t\u00a0\u2003\u3000\x85\x1c'", "  ", " ", "s", "'ll", "é", "日"]
    parts += ["the", "12", "?!", ".", ",", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    encoder = TextEncoder(read_tokenizer_definition(name))
    for batch in (texts, [""], [" "], ["", "a", ""]):
        ids, offsets = encoder.encode(pa.array(["skipped", *batch], pa.binary())[1:])
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(batch, name)


def test_first_fit_matches_linear_search():
    lengths = random.Random(0).choices(range(1, 101), k=700)
    bin_loads, expected = [0] * len(lengths), []
    for length in lengths:
        bin_idx = next(i for i, load in enumerate(bin_loads) if load + length <= 100)
        expected.append((bin_idx, bin_loads[bin_idx]))
        bin_loads[bin_idx] += length
    assert first_fit(lengths, 100) == expected
    assert first_fit([], 100) == []


def test_packs_sample_corpus_losslessly_with_low_padding(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    doc_ids, texts = zip(*collect_rows(docs_df, "doc_id", "text"))
    expected = {
        doc_id: [*ids, 0] for doc_id, ids in zip(doc_ids, reference_token_ids(texts))
    }
    pieces = queries.pack_document_chunks(spark, sample_dir).sort("start").collect()
    token_counts = Counter()
    for piece in pieces:
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (token_counts[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start :][: piece.length], "<u4")
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    sequence_lengths = get_sequence_lengths(pieces)
    assert max(sequence_lengths) == 1024 and np.mean(sequence_lengths) > 0.99 * 1024


def test_edge_case_rows_round_trip_across_multiple_groups(spark):
    rows = make_edge_case_documents()
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "start", "ids", "offset"
    )
    config = PackingConfig(sequence_tokens=50, end_id=50_256, group_bytes=50_000)
    expected = Counter()
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        ids = (*ids, 50_256)
        expected.update(
            (doc_id, ids[start : start + 50]) for start in range(0, len(ids), 50)
        )

    pieces = pack_pieces(docs_df, config).collect()
    assert max(get_sequence_lengths(pieces)) == 50
    assert (
        Counter((p.doc_id, tuple(np.frombuffer(p.ids, "<u4"))) for p in pieces)
        == expected
    )

    actual = Counter()
    for row in pack_sequences(docs_df, config, pad_id=-1).collect():
        *parts, padding = np.split(row.input_ids, np.cumsum(row.lengths))
        assert len(row.input_ids) == 50 and (padding == -1).all()
        actual.update(zip(row.doc_ids, map(tuple, parts)))
    assert actual == expected


def test_packing_depends_on_seed_but_not_partitioning(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, n % 7)) for n in range(300)]
    )
    config = PackingConfig(sequence_tokens=32, group_bytes=3000)
    baseline = collect_rows(pack_pieces(docs_df, config))
    assert baseline == collect_rows(pack_pieces(docs_df.coalesce(1), config))
    assert baseline != collect_rows(pack_pieces(docs_df, replace(config, seed=1)))


def test_distributes_duplicate_rows_evenly_across_groups(spark):
    docs_df = make_documents_df(spark, [(1, "same")] * 1000)
    pieces_df = pack_pieces(
        docs_df, PackingConfig(sequence_tokens=9999, group_bytes=6800)
    )
    sequence_lengths = get_sequence_lengths(pieces_df.collect())
    assert len(sequence_lengths) == 10 and max(sequence_lengths) < 1.1 * min(
        sequence_lengths
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_sequences(make_documents_df(spark, []), PackingConfig()).collect() == []
